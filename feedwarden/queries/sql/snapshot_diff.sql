SELECT a.package_id,
       CASE WHEN b.package_id IS NULL THEN 'ADDED' WHEN a.record_hash <> b.record_hash THEN 'CHANGED'
            ELSE 'UNCHANGED' END AS diff_type,
       b.version AS version_before, a.version AS version_after,
       b.publisher_id AS publisher_before, a.publisher_id AS publisher_after
FROM silver_package_history a
LEFT JOIN silver_package_history b ON a.package_id = b.package_id
     AND b.valid_from <= TIMESTAMP '2024-01-10 12:00:00'
     AND coalesce(b.valid_to > TIMESTAMP '2024-01-10 12:00:00', true)
WHERE a.valid_from <= TIMESTAMP '2024-01-29 12:00:00' AND coalesce(a.valid_to > TIMESTAMP '2024-01-29 12:00:00', true)
