SELECT *, CASE WHEN std_delta > 0 THEN (download_delta - mean_delta) / std_delta ELSE 0 END AS download_zscore,
       round(abs(download_zscore), 9) > 3 AS is_download_anomaly
FROM (SELECT *, avg(download_delta) OVER (PARTITION BY package_id) AS mean_delta,
             stddev_samp(download_delta) OVER (PARTITION BY package_id) AS std_delta
      FROM (SELECT *, downloads - lag(downloads) OVER (PARTITION BY package_id ORDER BY snapshot_date) AS download_delta
            FROM (SELECT package_id, snapshot_date, max(downloads) AS downloads FROM package_downloads GROUP BY ALL)))
