SELECT search_name, cve_id, row_number() OVER (PARTITION BY search_name ORDER BY cve_id) AS row_rank,
       (row_rank + 99) // 100 AS page_no, severity, published_date
FROM (SELECT 'keywords' AS search_name, * FROM silver_cve_details
      WHERE regexp_matches(lower(description), 'code assistant|ai agent')
      UNION ALL
      SELECT 'recent', * FROM silver_cve_details
      WHERE published_date BETWEEN TIMESTAMP '2024-01-24 06:00:00' AND TIMESTAMP '2024-01-31 06:00:00'
      UNION ALL
      SELECT 'high_llm', * FROM silver_cve_details
      WHERE lower(description) LIKE '%llm%' AND severity = 'HIGH'
        AND published_date BETWEEN TIMESTAMP '2024-01-01 06:00:00' AND TIMESTAMP '2024-01-31 06:00:00'
      UNION ALL
      SELECT 'by_id', * FROM silver_cve_details
      WHERE cve_id IN ('CVE-2022-900000007', 'CVE-2023-900000007', 'CVE-2024-900000007'))
WHERE cve_id IS NOT NULL
