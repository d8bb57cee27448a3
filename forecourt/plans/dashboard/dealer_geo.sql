WITH pairs AS (
    SELECT h.*, coalesce(iso_code, '') AS iso_code, coalesce(city, '') AS city,
           coalesce(lon, 0) AS lon
    FROM offer_history AS h LEFT JOIN dealers ON creator_name = dealer_name
    WHERE model = 'm3'
      AND query_dttm > (SELECT max(query_dttm) - INTERVAL 10 SECOND FROM offer_history)
)
SELECT DISTINCT creator_name, strlen(creator_name) AS creator_name_length, brand, model, body_id,
       count(*) OVER seller AS total_offers,
       count(DISTINCT offer_url) OVER seller AS unique_cars,
       min(offer_price) OVER (PARTITION BY iso_code, brand, model, body_id) AS min_price,
       iso_code, city, lon
FROM pairs
WINDOW seller AS (PARTITION BY iso_code, creator_name, brand, model, body_id)
ORDER BY total_offers DESC
