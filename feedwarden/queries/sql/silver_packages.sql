SELECT package_id, name, description, version, publisher_id, publisher_name, is_verified, downloads, stars, license,
       repository_url, keywords, flags_now AS risk_flags, len(flags_now)::INTEGER AS risk_score,
       len(flags_now) > 0 AS is_suspicious, created_at, updated_at, fetched_at AS _ingested_at
FROM flagged_package_records WHERE is_newest
