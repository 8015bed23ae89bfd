SELECT table_name, source, count(*) AS responses, coalesce(sum(record_count), 0)::BIGINT AS records
FROM bronze_rows GROUP BY ALL
UNION ALL
SELECT table_name, NULL, count(source), coalesce(sum(record_count), 0)::BIGINT
FROM bronze_table_names LEFT JOIN bronze_rows USING (table_name) GROUP BY table_name
