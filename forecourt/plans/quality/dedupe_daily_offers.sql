SELECT offer_url, query_dttm::DATE AS day, query_dttm, brand, model, body_id, offer_price,
       creator_name, count(*) OVER offer_day AS merged_rows
FROM offer_history
WHERE offer_url <> ''
WINDOW offer_day AS (PARTITION BY offer_url, query_dttm::DATE)
QUALIFY merged_rows = row_number() OVER (
    offer_day ORDER BY brand <> '', offer_price > 0, query_dttm, offer_number, offer_price,
                       brand, model, body_id, creator_name
)
