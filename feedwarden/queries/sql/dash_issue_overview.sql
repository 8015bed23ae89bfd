SELECT count(*) FILTER (state = 'open') AS open_issues, count(*) FILTER (state = 'closed') AS closed_issues,
       count(*) FILTER (is_pull_request) AS pull_requests, count(*) FILTER (is_security_related) AS security_related,
       count(*) AS total_issues
FROM silver_issues
