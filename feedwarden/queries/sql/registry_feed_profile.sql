SELECT fetched_at AS snapshot_at, count(*) AS total_packages, count(*) FILTER (is_verified) AS verified_packages,
       count(*) FILTER (source_flagged) AS flagged_packages, verified_packages / total_packages AS verified_share,
       flagged_packages / total_packages AS flagged_share, sum(coalesce(downloads, 0))::BIGINT AS total_downloads
FROM package_records GROUP BY fetched_at
