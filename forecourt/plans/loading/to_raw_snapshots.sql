SELECT 'cars.example' AS source, fetched_at AS query_dttm, document AS raw_json,
       '' AS brand, '' AS model, '' AS body_id, '' AS condition, fetch_id AS origin_id, run_date
FROM page_fetches JOIN {{select_product}} USING (fetch_id)
