SELECT risk_score, 'Risk Score ' || risk_score AS risk_level, count(*) AS packages FROM silver_packages GROUP BY ALL
