-- Each list entry in each run, with its last download and that download's document.
WITH last_fetches AS (
    SELECT fetch_id, url AS full_url, run_date, status
    FROM page_fetches
    QUALIFY fetch_id = max(fetch_id) OVER (PARTITION BY url, run_date)
)
SELECT *
FROM (
    SELECT *, unnest((SELECT list(DISTINCT run_date) FROM page_fetches)) AS run_date
    FROM {{parse_listing_urls}}
)
LEFT JOIN last_fetches USING (full_url, run_date)
LEFT JOIN {{select_product}} USING (fetch_id)
