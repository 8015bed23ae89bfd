SELECT cve_id, status, last_modified, cvss_score, severity, _ingested_at,
       CASE WHEN _ingested_at < TIMESTAMP '2024-01-25' THEN 'KEPT'
            WHEN first_fetch < TIMESTAMP '2024-01-25' THEN 'UPDATED' ELSE 'INSERTED' END AS merge_action
FROM silver_cve_details
JOIN (SELECT cve_id, min(fetched_at) AS first_fetch FROM cve_records GROUP BY cve_id) USING (cve_id)
