SELECT package_id, name, version, publisher_id, is_verified, downloads, risk_score, valid_from, _updated_at
FROM silver_package_history WHERE is_current
