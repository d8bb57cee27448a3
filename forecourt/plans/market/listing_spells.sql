WITH held AS (
    SELECT *, snapshot_number - dense_rank() OVER (
        PARTITION BY brand, model, body_id, offer_url ORDER BY query_dttm
    ) AS run
    FROM offer_history JOIN {{segment_snapshots}} USING (brand, model, body_id, query_dttm)
    WHERE offer_url <> ''
)
SELECT brand, model, body_id, offer_url,
       row_number() OVER (PARTITION BY brand, model, body_id, offer_url ORDER BY run)::INT AS spell,
       min(query_dttm) AS first_seen, max(query_dttm) AS last_seen,
       last(next_dttm ORDER BY query_dttm) AS gone_at,
       count(DISTINCT query_dttm) AS snapshots,
       last(offer_price ORDER BY query_dttm, offer_number, offer_price) FILTER (offer_price > 0)
           AS last_price
FROM held
GROUP BY brand, model, body_id, offer_url, run
