SELECT brand, model, body_id, offer_url,
       max(query_dttm)::DATE - min(query_dttm)::DATE AS days_listed,
       NOT bool_or(query_dttm = first_load) AS has_known_start,
       NOT bool_or(query_dttm = last_load) AS has_ended
FROM (
    SELECT *, min(query_dttm) OVER segment AS first_load, max(query_dttm) OVER segment AS last_load
    FROM offer_history
    WHERE brand <> ''
    WINDOW segment AS (PARTITION BY brand, model, body_id)
)
WHERE offer_url <> ''
GROUP BY ALL
