SELECT row_number() OVER (ORDER BY count(*) DESC, package_id, name)::INTEGER AS row_rank, package_id, name,
       count(*) AS version_count
FROM silver_package_history GROUP BY package_id, name HAVING count(*) > 1 QUALIFY row_rank <= 10
