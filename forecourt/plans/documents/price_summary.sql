SELECT snapshot_id, count(*) AS offers, avg(price) AS avg_price, min(price) AS min_price,
       max(price) AS max_price, first(currency ORDER BY number) AS currency
FROM {{flatten_offers}}
GROUP BY snapshot_id
