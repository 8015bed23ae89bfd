SELECT substr(source, 10) || '_raw' AS table_name,
       split_part(endpoint, '/', 3) || '/' || split_part(endpoint, '/', 4) AS repo_name,
       raw_data, source, fetched_at, ingestion_date, status_code, record_count
FROM (SELECT *, list(page_no) OVER one_fetch AS pages,
             coalesce(min(page_no) FILTER (page_no BETWEEN 1 AND 5 AND record_count < 100) OVER one_fetch, 5) AS last
      FROM chosen_responses
      WHERE source IN ('repo_api_repository', 'repo_api_issues', 'repo_api_releases', 'repo_api_contributors')
      WINDOW one_fetch AS (PARTITION BY fetch_id, source, endpoint))
WHERE regexp_matches(endpoint, '^/repos/[^/]+/[^/]+') AND record_count > 0
  AND (source <> 'repo_api_issues' OR page_no BETWEEN 1 AND last AND list_has_all(pages, generate_series(1, last)))
