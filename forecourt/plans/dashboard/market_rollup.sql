SELECT CASE grouping(c.brand, c.model, c.body_id)
           WHEN 0 THEN 'segment' WHEN 1 THEN 'model' WHEN 3 THEN 'brand' ELSE 'total'
       END AS level,
       coalesce(c.brand, '') AS brand, coalesce(c.model, '') AS model,
       coalesce(c.body_id, '') AS body_id,
       count(*) AS offers, count(DISTINCT nullif(creator_name, '')) AS dealer_count,
       min(offer_price) AS min_price, avg(offer_price) AS mean_price,
       median(offer_price) AS median_price, max(offer_price) AS max_price
FROM {{current_offers}} AS c
GROUP BY ROLLUP (c.brand, c.model, c.body_id)
HAVING count(*) > 0
