SELECT DATE '2024-01-31' AS summary_date, *,
       floor(100 - least(20, 2 * critical_cves) - least(15, 0.5 * high_cves) - least(10, suspicious_packages)
             - least(5, 0.5 * open_security_issues))::INTEGER AS security_score,
       TIMESTAMP '2024-01-31 06:00:00' AS computed_at
FROM (SELECT sum(stars)::BIGINT AS repo_stars, sum(forks)::BIGINT AS repo_forks,
             sum(open_issues)::BIGINT AS repo_open_issues
      FROM dash_repo_activity)
POSITIONAL JOIN (SELECT count(*) AS total_issues, count(*) FILTER (state = 'open') AS open_issues,
                        count(*) FILTER (is_security_related) AS security_issues,
                        count(*) FILTER (state = 'open' AND is_security_related) AS open_security_issues
                 FROM silver_issues)
POSITIONAL JOIN (SELECT count(*) AS total_packages, count(*) FILTER (is_suspicious) AS suspicious_packages,
                        count(*) FILTER (created_at >= TIMESTAMP '2024-01-24') AS new_packages_7d,
                        coalesce(avg(risk_score), 0) AS avg_risk_score
                 FROM silver_packages)
POSITIONAL JOIN (SELECT count(*) AS total_cves, count(*) FILTER (severity = 'CRITICAL') AS critical_cves,
                        count(*) FILTER (severity = 'HIGH') AS high_cves,
                        count(*) FILTER (is_relevant) AS relevant_cves, coalesce(max(cvss_score), 0) AS max_cvss_score
                 FROM silver_cve_details)
