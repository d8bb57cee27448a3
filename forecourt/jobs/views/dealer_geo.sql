WITH stock AS (
    SELECT creator_name, brand, model, body_id, count(*) AS offer_rows,
           count(DISTINCT offer_url) AS unique_cars, min(offer_price) AS lowest_price
    FROM offer_history
    WHERE model = 'm3'
      AND query_dttm > (SELECT max(query_dttm) FROM offer_history) - INTERVAL 10 SECONDS
    GROUP BY ALL
), places AS (
    SELECT dealer_name, iso_code, city, lon,
           sum(count(*)) OVER (PARTITION BY dealer_name, iso_code) AS entries
    FROM dealers GROUP BY dealer_name, iso_code, city, lon
), placed AS (
    SELECT stock.*, offer_rows * coalesce(entries, 1) AS total_offers,
           coalesce(iso_code, '') AS iso_code, coalesce(city, '') AS city, coalesce(lon, 0D) AS lon
    FROM stock LEFT JOIN places ON creator_name = dealer_name
)
SELECT creator_name, bigint(octet_length(creator_name)) AS creator_name_length, brand, model,
       body_id, total_offers, unique_cars,
       min(lowest_price) OVER (PARTITION BY iso_code, brand, model, body_id) AS min_price,
       iso_code, city, lon
FROM placed
ORDER BY total_offers DESC
