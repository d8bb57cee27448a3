WITH snapshots AS {{segment_snapshots}}, prices AS (
    SELECT brand, model, body_id, query_dttm, next_dttm, offer_url,
           min(offer_price) FILTER (offer_price > 0) AS price
    FROM offer_history JOIN snapshots USING (brand, model, body_id, query_dttm)
    WHERE offer_url <> ''
    GROUP BY ALL
), compared AS (
    SELECT brand, model, body_id, query_dttm, this.price AS new_price, before.price AS old_price,
           this.offer_url IS NOT NULL AS is_here, before.offer_url IS NOT NULL AS was_here
    FROM prices AS this
    FULL JOIN (SELECT * REPLACE (next_dttm AS query_dttm) FROM prices) AS before
        USING (brand, model, body_id, query_dttm, offer_url)
)
SELECT brand, model, body_id, query_dttm, previous_dttm,
       count(*) FILTER (NOT was_here) AS added,
       count(*) FILTER (NOT is_here) AS removed,
       count(*) FILTER (is_here AND was_here) AS kept,
       count(*) FILTER (new_price < old_price) AS cheaper,
       count(*) FILTER (new_price > old_price) AS dearer
FROM snapshots LEFT JOIN compared USING (brand, model, body_id, query_dttm)
WHERE previous_dttm IS NOT NULL
GROUP BY ALL
