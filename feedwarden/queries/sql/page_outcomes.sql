-- Each requested page with its distinct attempts.
SELECT fetch_id, source, endpoint, page_no, count(*) AS attempts, count(*) FILTER (NOT usable) AS failed,
       count(*) FILTER (status_code = 429) AS throttled,
       min(TRY_CAST(remaining AS INTEGER)) FILTER (regexp_full_match(remaining, '[0-9]{1,9}')) AS remaining
FROM (SELECT DISTINCT fetch_id, source, endpoint, page_no, fetched_at, status_code,
             status_code < 400 AND coalesce(json_valid(body), false) AS usable,
             list_filter(headers, lambda h: lower(h.name) = 'x-ratelimit-remaining')[1].value AS remaining
      FROM api_responses)
GROUP BY ALL
