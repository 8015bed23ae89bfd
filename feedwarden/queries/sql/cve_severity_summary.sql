SELECT severity, count(*) AS cve_count,
       round(sum(cvss_score::DECIMAL(18, 6) * 10)::DOUBLE / count(cvss_score)) / 10 AS avg_cvss,
       max(cvss_score) AS max_cvss, count(*) FILTER (is_relevant) AS relevant_count,
       min(published_date) AS earliest, max(published_date) AS latest
FROM silver_cve_details GROUP BY severity
