SELECT source, fetched_at, list_position, coalesce(cve_id, 'Unknown') AS cve_id,
       coalesce(printf('%.1f', v3_score), 'N/A') AS score_text, coalesce(v3_label, 'N/A') AS severity,
       coalesce(left(description, 100), 'No description') AS description_preview
FROM cve_records WHERE list_position < 3
