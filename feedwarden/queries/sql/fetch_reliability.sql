SELECT regexp_replace(source, '^vuln_api_cve_.*', 'vuln_api_cve') AS feed, count(*) AS pages,
       sum(attempts)::BIGINT AS attempts, sum(failed)::BIGINT AS failed_attempts,
       sum(throttled)::BIGINT AS throttled_attempts,
       count(*) FILTER (failed BETWEEN 1 AND attempts - 1) AS recovered_pages,
       count(*) FILTER (failed = attempts) AS lost_pages, min(remaining) AS lowest_rate_limit_remaining
FROM page_outcomes GROUP BY feed
