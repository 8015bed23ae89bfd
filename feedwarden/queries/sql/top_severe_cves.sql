SELECT row_number() OVER (ORDER BY cvss_score DESC, cve_id)::INTEGER AS row_rank, cve_id, cvss_score, severity,
       days_since_published, left(description, 100) AS description_preview
FROM silver_cve_details WHERE severity IN ('HIGH', 'CRITICAL') QUALIFY row_rank <= 10
