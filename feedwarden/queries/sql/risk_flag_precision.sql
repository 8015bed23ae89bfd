SELECT risk_flag, count(DISTINCT package_id) AS flagged_packages, count(verdict) AS judged_packages,
       count(*) FILTER (verdict = 'BLOCKED') AS blocked_packages, avg((verdict = 'BLOCKED')::INTEGER) AS blocked_share
FROM (SELECT package_id, unnest(flags_then) AS risk_flag,
             CASE WHEN fetched_at = max(fetched_at) FILTER (fetched_at <= reviewed_at) OVER (PARTITION BY package_id)
                  THEN status END AS verdict
      FROM package_sightings
      LEFT JOIN (SELECT package_id, reviewed_at, upper(trim(review_status, ' ')) AS status FROM package_reviews
                 WHERE status IN ('CLEARED', 'BLOCKED')
                 QUALIFY row_number() OVER (PARTITION BY package_id ORDER BY reviewed_at DESC, review_id DESC) = 1
                ) USING (package_id))
GROUP BY risk_flag
