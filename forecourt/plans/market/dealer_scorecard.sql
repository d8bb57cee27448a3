WITH priced AS (
    SELECT * FROM offer_history WHERE creator_name <> '' AND offer_url <> '' AND offer_price > 0
), sightings AS (
    SELECT *,
           lag(price) OVER (PARTITION BY creator_name, offer_url ORDER BY query_dttm) AS old_price,
           max(query_dttm) OVER (PARTITION BY creator_name, offer_url) AS last_seen
    FROM (
        SELECT creator_name, offer_url, query_dttm,
               last(offer_price ORDER BY offer_number, offer_price) AS price
        FROM priced
        GROUP BY ALL
    )
)
SELECT creator_name, count(DISTINCT offer_url) AS unique_cars, brands,
       count(*) FILTER (price < old_price) AS price_cuts,
       count(*) FILTER (price > old_price) AS price_rises,
       count(DISTINCT offer_url) FILTER (price < old_price) AS cars_with_cut,
       median(100 * (old_price - price)::DOUBLE / old_price) FILTER (price < old_price)
           AS median_cut_percent,
       avg(last_seen::DATE - query_dttm::DATE) FILTER (old_price IS NULL) AS mean_days_listed
FROM sightings
JOIN (SELECT creator_name, count(DISTINCT nullif(brand, '')) AS brands FROM priced GROUP BY ALL)
    USING (creator_name)
GROUP BY ALL
