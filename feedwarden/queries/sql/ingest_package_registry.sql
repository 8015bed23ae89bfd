SELECT raw_data, source, fetched_at, ingestion_date, status_code, record_count
FROM chosen_responses WHERE source = 'registry'
