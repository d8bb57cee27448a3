SELECT offer_url, brand, model, body_id, creator_name, offer_price,
       median(offer_price) OVER segment AS median_price,
       count(*) OVER segment AS segment_offers,
       100 * (median_price - offer_price) / median_price AS discount_percent
FROM {{current_offers}}
WINDOW segment AS (PARTITION BY brand, model, body_id)
QUALIFY segment_offers >= 5
    AND 10 * offer_price::DOUBLE BETWEEN 5 * median_price AND 9 * median_price
