SELECT *, below_range + above_range = 0 AS passed
FROM (SELECT 'cvss_score' AS column_name, count(cvss_score) AS checked_rows,
             count(*) FILTER (cvss_score < 0) AS below_range, count(*) FILTER (cvss_score > 10) AS above_range
      FROM silver_cve_details
      UNION ALL
      SELECT 'risk_score', count(risk_score), count(*) FILTER (risk_score < 0), count(*) FILTER (risk_score > 5)
      FROM gold_package_risk_scores
      UNION ALL
      SELECT 'downloads', count(downloads), count(*) FILTER (downloads < 0), 0 FROM gold_package_risk_scores
      UNION ALL
      SELECT 'days_since_creation', count(days_since_creation), count(*) FILTER (days_since_creation < 0), 0
      FROM gold_package_risk_scores)
