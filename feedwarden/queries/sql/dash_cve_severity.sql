SELECT severity, count(*) AS cve_count FROM silver_cve_details GROUP BY severity
