WITH dropped AS (
    SELECT brand, model, body_id, count(DISTINCT offer_url) AS dropped_offers
    FROM {{price_drop_alerts}}
    GROUP BY ALL
)
SELECT updated_at::DATE AS report_date, brand, model, body_id,
       count(DISTINCT offer_url) AS active_offers,
       count(DISTINCT offer_url) FILTER (days_since_first = 0) AS new_offers,
       coalesce(max(dropped_offers), 0) AS dropped_offers,
       min(current_price) FILTER (current_price > 0) AS min_price,
       avg(current_price) FILTER (current_price > 0) AS mean_price
FROM {{offer_lifecycle}} LEFT JOIN dropped USING (brand, model, body_id)
WHERE offer_url <> ''
GROUP BY ALL
