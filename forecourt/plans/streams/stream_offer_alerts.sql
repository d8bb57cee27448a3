WITH observations AS (
    SELECT snapshot_id, offer_url, query_dttm, arg_max(offer_price, offer_number) AS price
    FROM {{explode_offers}}
    WHERE offer_url <> '' AND offer_price > 0
    GROUP BY ALL
), accepted AS (
    SELECT *, lag(price) OVER (PARTITION BY offer_url ORDER BY snapshot_id) AS previous_price
    FROM observations AS o
    WHERE NOT EXISTS (
        SELECT 1 FROM observations AS earlier
        WHERE earlier.offer_url = o.offer_url AND earlier.snapshot_id < o.snapshot_id
          AND earlier.query_dttm >= o.query_dttm
    )
)
SELECT snapshot_id, offer_url, if(previous_price IS NULL, 'new_offer', 'price_drop') AS alert,
       query_dttm AS seen_at, previous_price, price AS current_price
FROM accepted
WHERE previous_price IS NULL OR price < previous_price
