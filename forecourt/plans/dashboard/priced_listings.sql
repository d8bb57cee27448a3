SELECT *, query_dttm::DATE AS day
FROM offer_history
WHERE brand <> '' AND offer_url <> '' AND offer_price > 0
