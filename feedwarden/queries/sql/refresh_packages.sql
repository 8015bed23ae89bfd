SELECT package_id, name, description, version, publisher_id, publisher_name, is_verified, downloads, stars, license,
       repository_url, keywords, refresh_flags AS risk_flags, len(refresh_flags)::INTEGER AS risk_score,
       len(refresh_flags) > 0 AS is_suspicious, created_at, updated_at, fetched_at AS _ingested_at
FROM flagged_package_records WHERE is_newest
