-- Only the two ends of each run of one time and position meet the offer's other rows.
WITH timed AS (
    SELECT *, (SELECT max(query_dttm) FROM offer_history) AS updated_at FROM offer_history
), latest AS (
    SELECT offer_url, struct(query_dttm, offer_number, offer_price) AS sighting,
           struct(brand, model, body_id, product_name, image_url, creator_name) AS details,
           updated_at, count(*) AS copies
    FROM timed WHERE query_dttm >= updated_at - INTERVAL 10 SECONDS GROUP BY ALL
), steps AS (
    SELECT *, lag(sighting.offer_price) OVER run AS below, lead(copies) OVER run AS above
    FROM latest
    WINDOW run AS (
        PARTITION BY offer_url, sighting.query_dttm, sighting.offer_number
        ORDER BY sighting, details
    )
    UNION ALL
    SELECT offer_url, max(struct(query_dttm, offer_number, offer_price)),
           NULL, NULL, NULL, NULL, NULL
    FROM timed WHERE query_dttm < updated_at - INTERVAL 10 SECONDS GROUP BY offer_url
), ordered AS (
    SELECT *, coalesce(below, lag(sighting.offer_price, 1, 0) OVER (
        PARTITION BY offer_url,
            if(below IS NULL OR above IS NULL, NULL, xxhash64(sighting, details))
        ORDER BY sighting, details
    )) AS price_before
    FROM steps
), moves AS (
    SELECT offer_url, details.*, sighting.query_dttm AS check_date, updated_at,
           if(nth = 1, price_before, sighting.offer_price) AS previous_price,
           sighting.offer_price AS current_price
    FROM ordered
    LATERAL VIEW explode(sequence(1, copies, 10000)) AS chunk
    LATERAL VIEW explode(sequence(chunk, least(chunk + 9999, copies))) AS nth
)
SELECT offer_url, image_url, brand, model, body_id, product_name, check_date, previous_price,
       current_price, current_price - previous_price AS price_change,
       if(previous_price > 0,
          rint(double(price_change) * 100 / previous_price * 100) / 100 + 0D,
          0D) AS price_change_percent,
       creator_name, int(previous_price > 0 AND price_change < 0) AS is_price_drop, updated_at
FROM moves
