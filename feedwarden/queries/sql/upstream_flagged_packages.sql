SELECT package_id, name, left(description, 60) AS description_preview, downloads, created_at::DATE AS created_date,
       is_verified
FROM package_records WHERE is_newest AND source_flagged
