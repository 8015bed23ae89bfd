SELECT row_number() OVER (ORDER BY risk_score DESC, downloads DESC, package_id, name)::INTEGER AS row_rank,
       package_id, name, risk_score, downloads, array_to_string(risk_flags, ', ') AS flags_text
FROM gold_review_queue QUALIFY row_rank <= 15
