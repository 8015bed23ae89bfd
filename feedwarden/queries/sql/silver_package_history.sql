SELECT package_id, name, description, version, publisher_id, publisher_name, is_verified, downloads,
       flags_then AS risk_flags, len(flags_then)::INTEGER AS risk_score, record_hash, fetched_at AS valid_from,
       lead(fetched_at) OVER (PARTITION BY package_id ORDER BY fetched_at) AS valid_to,
       valid_to IS NULL AS is_current, coalesce(valid_to, last_seen_at) AS _updated_at
FROM package_sightings WHERE change_type <> 'NO_CHANGE'
