SELECT state, is_pull_request, count(*) AS issue_count, count(*) FILTER (is_security_related) AS security_related
FROM silver_issues GROUP BY ALL
