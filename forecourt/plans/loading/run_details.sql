SELECT url_index, run_date, brand, model, status,
       CASE WHEN fetch_id IS NULL THEN 'not_fetched'
            WHEN status IS DISTINCT FROM 200 THEN 'fetch_failed'
            WHEN document IS NULL THEN 'no_data'
            WHEN coalesce(l.product_name, '') = '' THEN 'no_name'
            ELSE 'ok'
       END AS outcome,
       if(outcome = 'ok', l.product_name, NULL) AS product_name,
       if(outcome = 'ok', l.json_size, NULL) AS json_size
FROM {{listed_loads}} AS l
