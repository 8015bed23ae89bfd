SELECT package_id, name, description, publisher_name, is_verified, downloads, risk_score, risk_flags,
       days_since_creation, downloads_per_day, created_at, 'PENDING' AS review_status,
       NULL::VARCHAR AS reviewer_notes, scored_at AS flagged_at
FROM gold_package_risk_scores WHERE is_suspicious
