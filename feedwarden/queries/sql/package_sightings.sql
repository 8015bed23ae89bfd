-- Each package in each snapshot that lists it, with its hash and the change since its previous sighting.
SELECT *, lag(record_hash) OVER (PARTITION BY package_id ORDER BY fetched_at) AS old_hash,
       CASE WHEN old_hash IS NULL THEN 'INSERT' WHEN old_hash <> record_hash THEN 'UPDATE' ELSE 'NO_CHANGE' END
           AS change_type,
       max(fetched_at) OVER (PARTITION BY package_id) AS last_seen_at
FROM (SELECT *, md5(coalesce(description, '') || '||' || coalesce(publisher_id, '') || '||'
                    || coalesce(is_verified::VARCHAR || '||', '') || coalesce(version, '')) AS record_hash
      FROM flagged_package_records WHERE is_best)
