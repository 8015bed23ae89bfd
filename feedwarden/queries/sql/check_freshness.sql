SELECT *, (epoch_us(TIMESTAMP '2024-01-31 06:00:00') - epoch_us(latest_at)) / 3600000000 AS age_hours,
       coalesce(age_hours <= 24, false) AS passed
FROM (SELECT table_name, max(fetched_at)::TIMESTAMP AS latest_at
      FROM bronze_table_names LEFT JOIN bronze_rows USING (table_name) GROUP BY table_name
      UNION ALL SELECT 'package_downloads', max(snapshot_date)::TIMESTAMP FROM package_downloads
      UNION ALL SELECT 'packages', max(updated_at) FROM silver_packages)
