WITH drops AS (
    SELECT *, abs(price_change_percent) AS drop_percent
    FROM {{price_drop_alerts}}
    QUALIFY row_number() OVER (
        PARTITION BY offer_url
        ORDER BY price_change_percent, current_price, previous_price, brand, model, body_id
    ) = 1
)
SELECT filter_id,
       row_number() OVER (PARTITION BY filter_id ORDER BY drop_percent DESC, offer_url)::INT
           AS place,
       offer_url, previous_price, current_price, drop_percent,
       count(*) OVER (PARTITION BY filter_id) AS total_matches
FROM saved_filters
JOIN drops ON drop_percent >= coalesce(min_drop_percent, 0) AND {{filter_allows_segment}}
QUALIFY place <= 5
