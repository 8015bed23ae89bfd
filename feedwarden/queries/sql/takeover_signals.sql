SELECT package_id, count(*) FILTER (transferred) > 0 AS publisher_changed,
       max(valid_from) FILTER (transferred) AS last_transfer_at,
       last(seller ORDER BY valid_from) FILTER (transferred) AS previous_publisher_id,
       count(*) FILTER (edited AND valid_from >= TIMESTAMP '2024-01-17 06:00:00') > 0 AS description_changed,
       (CASE WHEN count(*) FILTER (is_current AND NOT is_verified) > 0 THEN ['UNVERIFIED_PUBLISHER'] ELSE [] END)
       || (CASE WHEN description_changed THEN ['RECENT_DESCRIPTION_CHANGE'] ELSE [] END) AS signal_flags
FROM (SELECT *, lag(publisher_id) OVER timeline AS seller,
             coalesce(publisher_id, '') <> lag(coalesce(publisher_id, '')) OVER timeline AS transferred,
             coalesce(description, '') <> lag(coalesce(description, '')) OVER timeline AS edited
      FROM silver_package_history WINDOW timeline AS (PARTITION BY package_id ORDER BY valid_from))
GROUP BY package_id
