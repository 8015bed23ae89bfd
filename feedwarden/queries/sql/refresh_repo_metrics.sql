SELECT r ->> 'full_name' AS repo_name, TRY_CAST(r ->> 'stargazers_count' AS INTEGER) AS stars,
       TRY_CAST(r ->> 'forks_count' AS INTEGER) AS forks,
       TRY_CAST(r ->> 'open_issues_count' AS INTEGER) AS open_issues,
       TRY_CAST(r ->> 'subscribers_count' AS INTEGER) AS watchers, TRY_CAST(r ->> 'size' AS INTEGER) AS repo_size_kb,
       r ->> 'language' AS primary_language, snapshot_at, snapshot_date
FROM repository_payloads
