SELECT row_number() OVER (ORDER BY risk_score DESC, downloads DESC, package_id, name)::INTEGER AS row_rank,
       package_id, name, risk_score, risk_flags, downloads, downloads_per_day, is_verified, days_since_creation
FROM gold_package_risk_scores WHERE risk_score > 0 QUALIFY row_rank <= 10
