SELECT *, (closed_at::DATE - created_at::DATE)::INTEGER AS days_to_close,
       CASE WHEN state = 'open' THEN (DATE '2024-01-31' - created_at::DATE)::INTEGER END AS days_open
FROM issue_records i
WHERE _ingested_at = (SELECT max(fetched_at)::TIMESTAMP FROM issues_raw p WHERE p.repo_name = i.repo_name)
