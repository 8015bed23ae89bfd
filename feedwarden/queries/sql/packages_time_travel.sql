WITH numbered AS (SELECT fetched_at, (row_number() OVER (ORDER BY fetched_at) - 1)::INTEGER AS snapshot_no
                  FROM (SELECT DISTINCT fetched_at::TIMESTAMP AS fetched_at FROM packages_raw)),
     chosen AS (SELECT 'version' AS selector, * FROM numbered WHERE snapshot_no = 2
                UNION ALL
                (SELECT 'timestamp', * FROM numbered WHERE fetched_at <= TIMESTAMP '2024-01-27'
                 ORDER BY fetched_at DESC LIMIT 1))
SELECT selector, snapshot_no, fetched_at AS snapshot_at, package_id, name, version, publisher_id, downloads,
       len(flags_then)::INTEGER AS risk_score
FROM chosen JOIN flagged_package_records USING (fetched_at)
