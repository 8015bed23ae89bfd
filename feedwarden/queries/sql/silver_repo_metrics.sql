SELECT * EXCLUDE (raw_data), stars - coalesce(lag(stars) OVER series, stars) AS stars_delta,
       forks - coalesce(lag(forks) OVER series, forks) AS forks_delta
FROM (SELECT r ->> 'full_name' AS repo_name,
             TRY_CAST((r -> 'stargazers_count')::VARCHAR AS INTEGER) AS stars,
             TRY_CAST((r -> 'forks_count')::VARCHAR AS INTEGER) AS forks,
             TRY_CAST((r -> 'open_issues_count')::VARCHAR AS INTEGER) AS open_issues,
             TRY_CAST((r -> 'subscribers_count')::VARCHAR AS INTEGER) AS watchers,
             TRY_CAST((r -> 'size')::VARCHAR AS INTEGER) AS repo_size_kb, r ->> 'language' AS primary_language,
             TRY_CAST(r ->> 'created_at' AS TIMESTAMPTZ)::TIMESTAMP AS repo_created_at,
             TRY_CAST(r ->> 'pushed_at' AS TIMESTAMPTZ)::TIMESTAMP AS last_push_at,
             snapshot_at, snapshot_date, raw_data
      FROM repository_payloads)
WINDOW series AS (PARTITION BY repo_name ORDER BY snapshot_at, raw_data)
