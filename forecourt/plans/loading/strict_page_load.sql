WITH tries AS (
    SELECT *, row_number() OVER (PARTITION BY url, run_date ORDER BY fetch_id) AS n
    FROM page_fetches
    QUALIFY n <= 4
), loads AS (
    SELECT url, run_date,
           min(fetch_id) FILTER (status = 200) AS fetch_id,
           arg_min(fetched_at, n) FILTER (status = 200) AS fetched_at,
           coalesce(min(n) FILTER (status = 200), count(*))::INT AS attempts
    FROM tries
    GROUP BY url, run_date
)
SELECT url, run_date,
       CASE WHEN fetch_id IS NULL THEN 'fetch_failed'
            WHEN document IS NULL THEN 'no_data'
            ELSE 'stored'
       END AS outcome,
       attempts, if(document IS NULL, NULL, fetched_at) AS query_dttm, product_name, json_size
FROM loads LEFT JOIN {{select_product}} USING (fetch_id)
