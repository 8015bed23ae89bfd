SELECT DISTINCT cve_id, description, status, published_date, last_modified, v3_score AS cvss_score,
       v3_label AS severity, cvss_v3_vector, regexp_matches(lower(description), 'agent|llm') AS is_relevant,
       fetched_at AS _ingested_at
FROM cve_records WHERE cve_id IS NOT NULL
