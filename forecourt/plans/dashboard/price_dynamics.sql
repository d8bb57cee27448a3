WITH closing AS (
    SELECT brand, model, body_id, day, offer_url,
           last(offer_price ORDER BY query_dttm, offer_number, offer_price) AS price
    FROM {{priced_listings}}
    GROUP BY ALL
), listed AS (
    SELECT brand, model, body_id, day, count(*) AS offers, min(price) AS min_price,
           avg(price) AS mean_price, max(price) AS max_price
    FROM closing
    GROUP BY ALL
), declared AS (
    SELECT brand, model, body_id, day, declared_low, declared_high
    FROM {{numeric_headers}}
    QUALIFY row_number() OVER (
        PARTITION BY brand, model, body_id, day ORDER BY (query_dttm, min_price, max_price) DESC
    ) = 1
)
SELECT listed.*,
       mean_price - lag(mean_price) OVER (PARTITION BY brand, model, body_id ORDER BY day)
           AS mean_change,
       declared_low, declared_high
FROM listed LEFT JOIN declared USING (brand, model, body_id, day)
