WITH placed AS (
    SELECT * FROM {{current_offers}} JOIN {{dealer_positions}} ON dealer_name = creator_name
)
SELECT a.offer_url, a.creator_name, a.offer_price, b.offer_url AS rival_url,
       b.creator_name AS rival_dealer, b.offer_price AS rival_price,
       round({{great_circle_km}}, 3) AS distance_km
FROM placed AS a JOIN placed AS b USING (brand, model, body_id)
WHERE b.creator_name <> a.creator_name AND b.offer_price < a.offer_price
  AND {{great_circle_km}} <= 100
QUALIFY row_number() OVER (PARTITION BY a.offer_url ORDER BY b.offer_price, b.offer_url) = 1
