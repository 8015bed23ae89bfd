SELECT package_id, row_number() OVER (PARTITION BY package_id ORDER BY valid_from)::INTEGER AS version_no,
       name, description, version, publisher_id, is_verified, valid_from, valid_to
FROM silver_package_history
WHERE package_id IN (SELECT package_id FROM package_reviews WHERE upper(trim(review_status, ' ')) = 'BLOCKED')
