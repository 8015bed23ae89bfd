SELECT package_id, old_hash, record_hash AS new_hash, change_type FROM package_sightings WHERE is_newest
