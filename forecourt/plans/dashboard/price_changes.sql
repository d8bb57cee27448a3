WITH ordered AS (
    SELECT *,
           lag(offer_price, 1, 0) OVER (
               PARTITION BY offer_url
               ORDER BY query_dttm, offer_number, offer_price, brand, model, body_id,
                        product_name, image_url, creator_name
           ) AS previous_price,
           max(query_dttm) OVER () AS updated_at
    FROM offer_history
)
SELECT offer_url, image_url, brand, model, body_id, product_name, query_dttm AS check_date,
       previous_price, offer_price AS current_price, offer_price - previous_price AS price_change,
       if(previous_price > 0,
          round_even(price_change::DOUBLE * 100 / previous_price * 100, 0) / 100 + 0,
          0) AS price_change_percent,
       creator_name, (previous_price > 0 AND offer_price < previous_price)::INT AS is_price_drop,
       updated_at
FROM ordered
WHERE query_dttm >= updated_at - INTERVAL 10 SECOND
