SELECT review_id, r.package_id, reviewed_at::TIMESTAMP AS reviewed_at, version, publisher_id, risk_score, valid_from,
       CASE WHEN valid_from IS NOT NULL THEN valid_to IS NOT NULL END AS changed_since
FROM package_reviews r
LEFT JOIN silver_package_history h ON r.package_id = h.package_id
     AND valid_from <= r.reviewed_at::TIMESTAMP AND coalesce(valid_to > r.reviewed_at::TIMESTAMP, true)
