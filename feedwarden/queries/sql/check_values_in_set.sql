SELECT 'severity' AS column_name, severity AS invalid_value, count(*) AS row_count FROM silver_cve_details
WHERE (severity IN ('CRITICAL', 'HIGH', 'MEDIUM', 'LOW', 'UNKNOWN')) IS NOT TRUE GROUP BY severity
UNION ALL
SELECT 'state', state, count(*) FROM silver_issues WHERE (state IN ('open', 'closed')) IS NOT TRUE GROUP BY state
UNION ALL
SELECT 'review_status', review_status, count(*) FROM package_reviews
WHERE (review_status IN ('PENDING', 'REVIEWED', 'CLEARED', 'BLOCKED')) IS NOT TRUE GROUP BY review_status
