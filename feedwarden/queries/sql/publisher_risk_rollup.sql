SELECT publisher_id, count(*) AS packages, count(*) FILTER (risk_score > 0) AS suspicious_packages,
       coalesce(sum(downloads), 0)::BIGINT AS total_downloads,
       coalesce(sum(downloads) FILTER (risk_score > 0), 0)::BIGINT AS suspicious_downloads,
       avg(risk_score) AS avg_risk_score,
       first(package_id ORDER BY risk_score DESC, downloads DESC, package_id) AS riskiest_package_id
FROM best_current_packages GROUP BY publisher_id
