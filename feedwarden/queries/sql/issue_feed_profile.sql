SELECT f.repo_name, fetched_at, count(_ingested_at) AS total_issues, count(*) FILTER (state = 'open') AS open_issues,
       total_issues - open_issues AS closed_issues,
       count(*) FILTER (list_has_any(list_transform(labels, lambda l: lower(l)),
                                     ['security', 'vulnerability', 'cve', 'exploit', 'malicious'])) AS security_tagged
FROM (SELECT DISTINCT repo_name, fetched_at::TIMESTAMP AS fetched_at FROM issues_raw) f
LEFT JOIN issue_records i ON f.repo_name = i.repo_name AND fetched_at = _ingested_at
GROUP BY f.repo_name, fetched_at
