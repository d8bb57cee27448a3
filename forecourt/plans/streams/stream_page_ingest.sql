SELECT url, run_date, fetch_id, 'cars.example' AS source, fetched_at AS query_dttm,
       document AS raw_json
FROM page_fetches JOIN {{select_product}} USING (fetch_id)
QUALIFY row_number() OVER (PARTITION BY url, run_date ORDER BY fetch_id) = 1
