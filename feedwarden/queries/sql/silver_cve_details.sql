SELECT cve_id, description, status, published_date, last_modified, cvss_score, severity, cvss_v3_vector,
       reference_urls, regexp_matches(lower(description), 'agent|llm|ai|code') AS is_relevant,
       (DATE '2024-01-31' - published_date::DATE)::INTEGER AS days_since_published, fetched_at AS _ingested_at
FROM cve_records
QUALIFY row_number() OVER (
    PARTITION BY cve_id ORDER BY fetched_at DESC, last_modified DESC, source, page, list_position) = 1
