SELECT repo_name, c AS critical_cves, h AS high_cves, s AS suspicious_packages, o AS open_security_issues,
       floor(100 - least(20, 2 * c) - least(15, 0.5 * h) - least(10, s) - least(5, 0.5 * o))::INTEGER AS capped_score,
       greatest(0, floor(100 - 3 * c - 1.5 * h - 0.3 * s - o))::INTEGER AS linear_score,
       CASE WHEN linear_score >= 80 THEN 'Good' WHEN linear_score >= 60 THEN 'Moderate'
            WHEN linear_score >= 40 THEN 'Elevated Risk' ELSE 'Critical' END AS status
FROM (SELECT repo AS repo_name,
             (SELECT count(*) FROM repository_cves WHERE repo_name = repo AND severity = 'CRITICAL') AS c,
             (SELECT count(*) FROM repository_cves WHERE repo_name = repo AND severity = 'HIGH') AS h,
             (SELECT count(*) FROM silver_packages JOIN repository_urls ON url = repository_url
              WHERE repo_name = repo AND is_suspicious) AS s,
             (SELECT count(*) FROM silver_issues
              WHERE lower(repo_name) = repo AND state = 'open' AND is_security_related) AS o
      FROM (SELECT DISTINCT lower(repo_name) AS repo FROM repository_raw))
