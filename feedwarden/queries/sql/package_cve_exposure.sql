SELECT package_id, name, repo_name, count(*) AS known_cves, count(*) FILTER (status = 'OPEN') AS unpatched_cves,
       max(cvss_score) FILTER (status = 'OPEN') AS max_unpatched_cvss
FROM best_current_packages
JOIN repository_urls ON url = repository_url
JOIN repository_cves USING (repo_name)
JOIN vulnerability_timeline USING (cve_id)
GROUP BY ALL
