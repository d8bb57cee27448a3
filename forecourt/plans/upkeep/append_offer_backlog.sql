SELECT query_dttm::DATE AS day, count(*) AS row_count,
       count(DISTINCT nullif(offer_url, '')) AS unique_cars,
       count(*) FILTER (offer_url = '') AS rows_without_url,
       sum(offer_price)::BIGINT AS price_sum
FROM {{extended_history}}
GROUP BY day
