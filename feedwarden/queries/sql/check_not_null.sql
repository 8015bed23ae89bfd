SELECT *, null_count / greatest(total_rows, 1) AS null_ratio, null_ratio <= threshold AS passed
FROM (SELECT 'packages' AS table_name,
             unnest(['package_id', 'name', 'description', 'downloads', 'license']) AS column_name,
             unnest([0, 0, 0.1, 0.1, 0.1])::DOUBLE AS threshold, count(*) AS total_rows,
             count(*) - unnest([count(package_id), count(name), count(description), count(downloads), count(license)])
                 AS null_count
      FROM silver_packages
      UNION ALL
      SELECT 'cve_details', unnest(['cve_id', 'severity', 'cvss_score']), unnest([0, 0, 0.1]), count(*),
             count(*) - unnest([count(cve_id), count(severity), count(cvss_score)])
      FROM silver_cve_details)
