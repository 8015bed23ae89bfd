SELECT name, package_id, publisher_id, first_seen_at, first_value(package_id) OVER holders AS original_id,
       first_value(publisher_id) OVER holders AS original_publisher_id,
       NOT first_value(is_held) OVER holders AS was_given_up
FROM (SELECT lower(name) AS name, package_id, min(fetched_at) AS first_seen_at, min(created_at) AS created_at,
             first(publisher_id ORDER BY fetched_at DESC, publisher_id DESC) AS publisher_id,
             bool_or(is_newest) AS is_held
      FROM package_records WHERE name IS NOT NULL AND package_id IS NOT NULL GROUP BY lower(name), package_id)
WINDOW holders AS (PARTITION BY name ORDER BY first_seen_at, created_at, package_id)
QUALIFY is_held AND package_id <> original_id AND (publisher_id = original_publisher_id) IS NOT TRUE
