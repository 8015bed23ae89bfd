SELECT package_id, name, description, version, publisher_id, is_verified, risk_score, valid_from, valid_to
FROM silver_package_history
WHERE valid_from <= TIMESTAMP '2024-01-20 08:00:00' AND coalesce(valid_to > TIMESTAMP '2024-01-20 08:00:00', true)
