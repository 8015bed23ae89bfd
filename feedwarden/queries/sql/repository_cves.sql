-- Each CVE once per repository that its URLs name.
SELECT DISTINCT repo_name, cve_id, severity, cvss_score
FROM (SELECT *, unnest(reference_urls) AS url FROM silver_cve_details) JOIN repository_urls USING (url)
