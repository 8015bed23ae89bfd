SELECT raw_data, source, fetched_at, ingestion_date, status_code, coalesce(cve_count, record_count) AS record_count
FROM chosen_responses WHERE starts_with(source, 'vuln_api_cve_') OR starts_with(source, 'vuln_api_') AND cve_count > 0
