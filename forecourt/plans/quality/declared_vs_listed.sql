WITH figures AS (
    SELECT brand, model, body_id, query_dttm,
           max(declared_count) AS declared_count, min(declared_low) AS declared_low,
           max(declared_high) AS declared_high,
           count(DISTINCT nullif(offer_url, '')) AS listed_count,
           min(offer_price) FILTER (offer_url <> '' AND offer_price > 0) AS listed_low,
           max(offer_price) FILTER (offer_url <> '' AND offer_price > 0) AS listed_high
    FROM (SELECT * FROM {{numeric_headers}} UNION ALL BY NAME SELECT * FROM offer_history)
    WHERE brand <> ''
    GROUP BY ALL
)
SELECT *,
       CASE WHEN declared_count IS NULL OR declared_low IS NULL OR declared_high IS NULL
                 OR listed_low IS NULL THEN 'incomplete'
            WHEN declared_count <> listed_count THEN 'count_differs'
            WHEN declared_low <> listed_low OR declared_high <> listed_high THEN 'range_differs'
            ELSE 'agrees'
       END AS verdict
FROM figures
