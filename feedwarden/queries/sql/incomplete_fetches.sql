SELECT fetch_id, source, endpoint, max(page_no) AS last_page,
       last_page - count(*) FILTER (failed < attempts) AS missing_pages
FROM page_outcomes WHERE page_no >= 1 GROUP BY fetch_id, source, endpoint HAVING missing_pages > 0
