SELECT run_date, count(*) AS pages, sum(len(statuses))::BIGINT AS attempts,
       count(*) FILTER (list_position(statuses, 200) = 1) AS ok_at_once,
       count(*) FILTER (list_position(statuses, 200) > 1) AS ok_after_retry,
       count(*) FILTER (NOT list_contains(statuses, 200)) AS never_ok,
       count(*) FILTER (list_contains(statuses, 200) AND statuses[-1] <> 200) AS lost_again
FROM (
    SELECT run_date, list(coalesce(status, 0) ORDER BY fetch_id) AS statuses
    FROM page_fetches
    GROUP BY run_date, url
)
GROUP BY run_date
