-- The rows of the daily load, with raw_json as it is before _url_info goes in.
SELECT url_index, run_date, 'cars.example' AS source, run_date + INTERVAL 13 HOUR AS query_dttm,
       brand, model, body_id, condition, full_url AS source_url, product_name, document AS raw_json
FROM {{listed_loads}}
WHERE document IS NOT NULL
