SELECT *, bool_and(passed) OVER (PARTITION BY table_name) AS published
FROM (SELECT table_name, unnest([1, 2, 3]) AS check_no, unnest(['row_count_range', 'unique', 'not_null']) AS check_name,
             unnest([n, n - keys, n - filled]) AS observed, unnest([n > 0, n = keys, n = filled]) AS passed
      FROM (SELECT 'packages' AS table_name, count(*) AS n, count(DISTINCT [package_id]) AS keys,
                   count(package_id) AS filled
            FROM silver_packages
            UNION ALL SELECT 'cve_details', count(*), count(DISTINCT [cve_id]), count(cve_id) FROM silver_cve_details
            UNION ALL
            SELECT 'releases', count(*), count(DISTINCT [release_id]), count(release_id) FROM silver_releases))
QUALIFY check_no <= coalesce(min(check_no) FILTER (NOT passed) OVER (PARTITION BY table_name), 3)
