SELECT brand, model,
       count(*) FILTER (condition = 'new') AS new_offers,
       count(*) FILTER (condition = 'used') AS used_offers,
       median(offer_price) FILTER (condition = 'new') AS new_median,
       median(offer_price) FILTER (condition = 'used') AS used_median,
       used_median / new_median AS used_to_new
FROM {{current_offers}}
JOIN (
    SELECT brand, model, body_id, query_dttm, min(condition) AS condition
    FROM header_history
    GROUP BY ALL
) USING (brand, model, body_id, query_dttm)
WHERE condition IN ('new', 'used')
GROUP BY brand, model
