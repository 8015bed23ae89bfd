WITH days AS (SELECT fetched_at::DATE AS summary_date, max(fetched_at)::TIMESTAMP AS last_snapshot
              FROM packages_raw GROUP BY 1),
     known_cves AS (SELECT summary_date AS day, severity FROM days JOIN cve_records ON fetched_at::DATE <= summary_date
                    QUALIFY row_number() OVER (
                        PARTITION BY summary_date, cve_id
                        ORDER BY fetched_at DESC, last_modified DESC, source, page, list_position) = 1),
     known_issues AS (SELECT * FROM issue_records
                      JOIN (SELECT summary_date AS day, repo_name, max(fetched_at)::TIMESTAMP AS _ingested_at
                            FROM days JOIN issues_raw ON fetched_at::DATE <= summary_date GROUP BY ALL)
                      USING (repo_name, _ingested_at))
SELECT summary_date,
       floor(100 - least(20, 2 * critical_cves) - least(15, 0.5 * high_cves) - least(10, suspicious_packages)
             - least(5, 0.5 * open_security_issues))::INTEGER AS security_score,
       suspicious_packages, critical_cves, open_security_issues
FROM (SELECT summary_date,
             (SELECT count(*) FROM flagged_package_records WHERE fetched_at = last_snapshot AND len(flags_then) > 0)
                 AS suspicious_packages,
             (SELECT count(*) FROM known_cves WHERE day = summary_date AND severity = 'CRITICAL') AS critical_cves,
             (SELECT count(*) FROM known_cves WHERE day = summary_date AND severity = 'HIGH') AS high_cves,
             (SELECT count(*) FROM known_issues WHERE day = summary_date AND state = 'open' AND is_security_related)
                 AS open_security_issues
      FROM days)
