SELECT package_id, name, description, publisher_name, is_verified, downloads, stars, risk_flags, risk_score,
       is_suspicious, created_at, updated_at, (DATE '2024-01-31' - created_at::DATE)::INTEGER AS days_since_creation,
       CASE WHEN days_since_creation > 0 THEN downloads / days_since_creation ELSE downloads END AS downloads_per_day,
       (SELECT count(*) > 1 FROM silver_package_history h WHERE h.package_id = p.package_id) AS has_history_changes,
       TIMESTAMP '2024-01-31 06:00:00' AS scored_at
FROM silver_packages p
