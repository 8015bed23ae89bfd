SELECT cve_id, published_date::DATE AS disclosed_date, severity, patch_released_date,
       (patch_released_date - disclosed_date)::INTEGER AS days_to_patch,
       CASE WHEN patch_released_date IS NULL THEN 'OPEN' ELSE 'PATCHED' END AS status
FROM silver_cve_details
LEFT JOIN (SELECT named, min(published_at)::DATE AS patch_released_date
           FROM (SELECT unnest(regexp_extract_all(lower(release_notes), 'cve-[0-9]{4}-[0-9]{4,}')) AS named, *
                 FROM silver_releases WHERE is_draft IS NOT TRUE)
           GROUP BY named) ON named = lower(cve_id)
WHERE cve_id IS NOT NULL
