SELECT package_id, row_number() OVER (ORDER BY valid_from)::INTEGER AS version_no, name, description, version,
       publisher_id, publisher_name, is_verified, downloads, risk_flags, risk_score, valid_from, valid_to, is_current,
       valid_from <= TIMESTAMP '2024-01-20 08:00' AND coalesce(valid_to > TIMESTAMP '2024-01-20 08:00', true) AS in_force
FROM silver_package_history WHERE package_id = '93a1a6ee6f89cb45'
