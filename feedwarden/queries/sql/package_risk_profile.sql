SELECT count(*) AS total_packages, count(*) FILTER (is_suspicious) AS suspicious_packages,
       avg(is_suspicious::INTEGER) AS suspicious_share, count(*) FILTER (is_verified) AS verified_packages,
       avg(risk_score) AS avg_risk_score, max(risk_score) AS max_risk_score
FROM silver_packages
