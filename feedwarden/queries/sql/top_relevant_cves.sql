SELECT row_number() OVER (ORDER BY cvss_score DESC, cve_id)::INTEGER AS row_rank, cve_id, cvss_score, severity,
       left(description, 150) AS description_preview
FROM silver_cve_details WHERE is_relevant QUALIFY row_rank <= 10
