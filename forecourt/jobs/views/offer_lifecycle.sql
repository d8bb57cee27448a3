WITH today AS (
    SELECT offer_url, image_url, brand, model, body_id, product_name,
           max(struct(query_dttm, offer_number, offer_price, creator_name)) AS closing
    FROM offer_history
    WHERE date(query_dttm) = (SELECT date(max(query_dttm)) FROM offer_history)
    GROUP BY ALL
)
SELECT offer_url, image_url, brand, model, body_id, product_name, first_seen_date,
       closing.query_dttm AS last_seen_date,
       bigint(datediff(date(closing.query_dttm), date(first_seen_date))) AS days_since_first,
       closing.offer_price AS current_price, closing.creator_name AS current_creator_name,
       1 AS is_active, (SELECT max(query_dttm) FROM offer_history) AS updated_at
FROM today
JOIN (
    SELECT offer_url AS known_url, min(query_dttm) AS first_seen_date
    FROM offer_history GROUP BY ALL
) ON offer_url <=> known_url
