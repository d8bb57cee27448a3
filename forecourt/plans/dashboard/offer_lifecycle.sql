WITH timed AS (
    SELECT *, min(query_dttm) OVER (PARTITION BY offer_url) AS first_seen_date,
           max(query_dttm) OVER () AS updated_at
    FROM offer_history
)
SELECT offer_url, image_url, brand, model, body_id, product_name, first_seen_date,
       query_dttm AS last_seen_date, query_dttm::DATE - first_seen_date::DATE AS days_since_first,
       offer_price AS current_price, creator_name AS current_creator_name, 1 AS is_active,
       updated_at
FROM timed
WHERE query_dttm::DATE = updated_at::DATE
QUALIFY row_number() OVER (
    PARTITION BY offer_url, image_url, brand, model, body_id, product_name
    ORDER BY (query_dttm, offer_number, offer_price, creator_name) DESC
) = 1
