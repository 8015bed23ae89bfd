WITH RECURSIVE
    listed AS (SELECT DISTINCT package_id, publisher_id, source_flagged FROM package_records
               WHERE package_id IS NOT NULL AND publisher_id IS NOT NULL),
    linked AS (SELECT DISTINCT a.publisher_id, b.publisher_id AS other FROM listed a JOIN listed b USING (package_id)),
    reached AS (SELECT * FROM linked
                UNION
                SELECT r.publisher_id, l.other FROM reached r JOIN linked l ON r.other = l.publisher_id),
    grouped AS (SELECT publisher_id, min(other) AS group_id FROM reached GROUP BY publisher_id)
SELECT * FROM grouped
JOIN (SELECT group_id, count(DISTINCT publisher_id) AS group_publishers, count(DISTINCT package_id) AS group_packages,
             count(DISTINCT package_id) FILTER (source_flagged) AS group_flagged_packages
      FROM grouped JOIN listed USING (publisher_id) GROUP BY group_id) USING (group_id)
