SELECT table_name, retention_days, cutoff_date,
       count(*) FILTER (ingestion_date < cutoff_date::VARCHAR) AS expired_rows,
       count(*) FILTER (ingestion_date >= cutoff_date::VARCHAR) AS kept_rows,
       min(ingestion_date) FILTER (ingestion_date >= cutoff_date::VARCHAR) AS oldest_kept
FROM (SELECT table_name, CASE table_name WHEN 'repo_events_raw' THEN 90 ELSE 365 END AS retention_days,
             DATE '2024-01-31' - retention_days AS cutoff_date
      FROM bronze_table_names)
LEFT JOIN bronze_rows USING (table_name) GROUP BY ALL
