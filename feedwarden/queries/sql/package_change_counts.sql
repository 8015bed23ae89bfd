SELECT fetched_at AS snapshot_at, change_type, count(*) AS packages FROM package_sightings GROUP BY ALL
