SELECT count(*) AS total_records, count(*) FILTER (is_current) AS current_records,
       count(*) FILTER (NOT is_current) AS historical_records, count(DISTINCT package_id) AS unique_packages
FROM silver_package_history
