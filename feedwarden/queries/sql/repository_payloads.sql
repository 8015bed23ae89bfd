-- Every distinct repository page, with its payload as r unless it is broken.
SELECT raw_data, fetched_at::TIMESTAMP AS snapshot_at, min(ingestion_date) AS snapshot_date,
       CASE WHEN json_valid(raw_data) THEN raw_data::JSON END AS r
FROM repository_raw GROUP BY repo_name, raw_data, source, fetched_at
