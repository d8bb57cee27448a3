WITH prices AS (
    SELECT brand, model, offer_url, day,
           last(offer_price ORDER BY query_dttm, offer_number, offer_price)::HUGEINT AS price,
           dense_rank() OVER (PARTITION BY brand, model ORDER BY day) AS day_number
    FROM {{priced_listings}}
    GROUP BY brand, model, offer_url, day
), factors AS (
    SELECT n.brand, n.model, n.day, count(o.price) AS matched_offers,
           coalesce(exp(avg(ln(n.price / o.price))), 1) AS daily_factor
    FROM prices AS n
    LEFT JOIN prices AS o
        ON o.brand = n.brand AND o.model = n.model AND o.offer_url = n.offer_url
        AND o.day_number = n.day_number - 1 AND o.price <= 2 * n.price AND n.price <= 2 * o.price
    GROUP BY ALL
)
SELECT *, 100 * product(daily_factor) OVER (PARTITION BY brand, model ORDER BY day) AS price_index
FROM factors
