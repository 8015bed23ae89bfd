SELECT table_name, []::VARCHAR[] AS missing_columns,
       CASE WHEN table_name IN ('packages_raw', 'cve_raw') THEN [] ELSE ['repo_name'] END AS extra_columns,
       count(source) AS row_count, count(source) FILTER (coalesce(record_count, 0) <= 0) AS empty_rows,
       count(source) FILTER (
           CASE WHEN json_valid(raw_data) THEN json_type(raw_data) ELSE 'BROKEN' END
           <> CASE WHEN table_name IN ('cve_raw', 'repository_raw') THEN 'OBJECT' ELSE 'ARRAY' END) AS broken_rows,
       row_count > 0 AND empty_rows = 0 AND broken_rows = 0 AS passed
FROM bronze_table_names LEFT JOIN bronze_rows USING (table_name) GROUP BY table_name
