SELECT filter_id, count(offer_url) AS offers,
       count(DISTINCT (brand, model, body_id)) FILTER (offer_url IS NOT NULL) AS segments,
       min(offer_price) AS min_price, avg(offer_price) AS mean_price, max(offer_price) AS max_price
FROM saved_filters LEFT JOIN {{current_offers}} ON {{filter_allows_segment}}
GROUP BY filter_id
