-- The latest successful, valid response of each page, stamped with the time at which its fetch began.
SELECT fetch_id, source, endpoint, page_no, body AS raw_data, started::TIMESTAMP AS fetched_at,
       strftime(started::TIMESTAMP, '%Y-%m-%d') AS ingestion_date, status_code,
       (CASE WHEN json_type(payload) = 'ARRAY' THEN json_array_length(payload) ELSE 1 END)::INTEGER AS record_count,
       CASE WHEN json_type(payload, '$.vulnerabilities') = 'ARRAY'
            THEN json_array_length(payload, '$.vulnerabilities')::INTEGER END AS cve_count
FROM (SELECT *, min(fetched_at) OVER (PARTITION BY fetch_id, source, endpoint) AS started,
             CASE WHEN json_valid(body) THEN body::JSON END AS payload
      FROM api_responses) a
WHERE status_code < 400 AND payload IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY fetch_id, source, endpoint, page_no ORDER BY a.fetched_at DESC, body DESC, status_code) = 1
