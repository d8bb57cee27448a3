WITH runs AS (
    SELECT unnest(generate_series(min(query_dttm)::DATE, max(query_dttm)::DATE, INTERVAL 1 DAY))
           + INTERVAL 14 HOUR AS updated_at
    FROM offer_history
), ordered AS (
    SELECT *, min(query_dttm) OVER (PARTITION BY offer_url) AS first_seen,
           lag(offer_price, 1, 0) OVER (
               PARTITION BY offer_url
               ORDER BY query_dttm, offer_number, offer_price, brand, model, body_id
           ) AS previous_price
    FROM offer_history
), seen AS (
    SELECT *, nullif(offer_url, '') AS url, updated_at - INTERVAL 1 DAY AS run_before,
           query_dttm = max(query_dttm) OVER (PARTITION BY updated_at, brand, model, body_id)
               AS shown
    FROM runs JOIN ordered ON query_dttm <= updated_at
)
SELECT updated_at, brand, model, max(query_dttm) AS data_as_of,
       count(DISTINCT url) FILTER (shown) AS on_sale,
       min(offer_price) FILTER (shown AND offer_price > 0) AS min_price,
       count(DISTINCT url) FILTER (
           query_dttm > run_before AND offer_price > 0 AND offer_price < previous_price
       ) AS price_drops,
       count(DISTINCT url) FILTER (first_seen > run_before) AS new_offers
FROM seen
GROUP BY ALL
