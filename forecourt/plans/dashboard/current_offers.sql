SELECT *
FROM {{latest_offers}}
WHERE brand <> '' AND offer_url <> '' AND offer_price > 0
QUALIFY row_number() OVER (
    PARTITION BY offer_url
    ORDER BY (query_dttm, offer_number, offer_price, brand, model, body_id, creator_name) DESC
) = 1
