SELECT table_name, true AS table_exists, count(source) AS row_count
FROM bronze_table_names LEFT JOIN bronze_rows USING (table_name) GROUP BY table_name
UNION ALL
SELECT unnest(['packages', 'cve_details', 'daily_security_summary']), false, NULL
