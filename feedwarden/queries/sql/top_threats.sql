SELECT row_number() OVER (ORDER BY risk_score DESC, package_id, name, downloads DESC)::INTEGER AS row_rank,
       package_id, name, risk_flags, downloads, risk_score
FROM gold_review_queue QUALIFY row_rank <= 20
