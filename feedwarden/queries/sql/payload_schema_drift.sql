SELECT table_name, field_name, list_contains(declared, field_name) AS is_declared, count(*) AS records,
       min(fetched_at) AS first_seen_at, max(fetched_at) AS last_seen_at
FROM (SELECT 'packages_raw' AS table_name, unnest(list_distinct(fields)) AS field_name, fetched_at,
             ['id', 'name', 'description', 'version', 'publisher', 'downloads', 'stars', 'created_at', 'updated_at',
              'license', 'repository', 'keywords', '_synthetic', '_is_suspicious'] AS declared
      FROM package_records
      UNION ALL
      SELECT 'cve_raw', unnest(list_distinct(fields)), fetched_at,
             ['id', 'sourceIdentifier', 'published', 'lastModified', 'vulnStatus', 'descriptions', 'metrics',
              'references']
      FROM cve_records
      UNION ALL
      SELECT 'repository_raw', unnest(list_distinct(json_keys(r))), snapshot_at,
             ['id', 'name', 'full_name', 'description', 'stargazers_count', 'forks_count', 'open_issues_count',
              'subscribers_count', 'watchers_count', 'size', 'language', 'created_at', 'updated_at', 'pushed_at']
      FROM repository_payloads)
GROUP BY ALL
