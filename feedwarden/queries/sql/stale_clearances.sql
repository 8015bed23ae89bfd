SELECT s.package_id, s.reviewed_at AS cleared_at,
       (SELECT count(*) FROM silver_package_history h
        WHERE h.package_id = s.package_id AND h.valid_from > s.valid_from) AS changes_since,
       s.version AS cleared_version, c.version AS current_version,
       coalesce(s.publisher_id, '') <> coalesce(c.publisher_id, '') AS publisher_changed
FROM (SELECT review_id, upper(trim(review_status, ' ')) AS status FROM package_reviews
      WHERE status IN ('PENDING', 'REVIEWED', 'CLEARED', 'BLOCKED')
      QUALIFY row_number() OVER (PARTITION BY package_id ORDER BY reviewed_at DESC, review_id DESC) = 1)
JOIN package_state_at_review s USING (review_id)
JOIN history_current_versions c USING (package_id)
WHERE status = 'CLEARED' AND changed_since
