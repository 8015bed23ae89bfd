SELECT fetched_at, coalesce(v3_label, 'UNKNOWN') AS severity, count(*) AS cve_count
FROM cve_records WHERE source = 'vuln_api_recent' AND has_v3 GROUP BY 1, 2
