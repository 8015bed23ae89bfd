SELECT package_id, name, risk_score, coalesce(status, 'PENDING') AS review_status, reviewer_notes,
       coalesce(first_flagged, TIMESTAMP '2024-01-31 06:00:00') AS flagged_at
FROM best_current_packages
LEFT JOIN (SELECT package_id, upper(trim(review_status, ' ')) AS status, reviewer_notes FROM package_reviews
           WHERE status IN ('PENDING', 'REVIEWED', 'CLEARED', 'BLOCKED')
           QUALIFY row_number() OVER (PARTITION BY package_id ORDER BY reviewed_at DESC NULLS LAST, review_id DESC) = 1
          ) USING (package_id)
LEFT JOIN (SELECT package_id, min(fetched_at) AS first_flagged FROM package_sightings
           WHERE len(flags_then) > 0 GROUP BY package_id) USING (package_id)
WHERE risk_score > 0
