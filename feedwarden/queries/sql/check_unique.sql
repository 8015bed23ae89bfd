SELECT table_name, total_rows, distinct_keys, total_rows - distinct_keys AS duplicates, null_keys,
       duplicates = 0 AS is_unique, is_unique AND null_keys = 0 AS passed
FROM (SELECT 'packages' AS table_name, count(*) AS total_rows, count(DISTINCT [package_id]) AS distinct_keys,
             count(*) - count(package_id) AS null_keys
      FROM silver_packages
      UNION ALL
      SELECT 'packages_scd', count(*), count(DISTINCT (package_id, valid_from)),
             count(*) FILTER (package_id IS NULL OR valid_from IS NULL)
      FROM silver_package_history
      UNION ALL
      SELECT 'cve_details', count(*), count(DISTINCT [cve_id]), count(*) - count(cve_id) FROM silver_cve_details
      UNION ALL
      SELECT 'suspicious_packages', count(*), count(DISTINCT [package_id]), count(*) - count(package_id)
      FROM gold_review_queue
      UNION ALL
      SELECT 'package_downloads', count(*), count(DISTINCT (package_id, snapshot_date)),
             count(*) FILTER (package_id IS NULL OR snapshot_date IS NULL)
      FROM package_downloads)
