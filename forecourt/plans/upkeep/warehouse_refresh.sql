-- The inner WITH clauses put the grown tables in the place of the input tables.
WITH all_snapshots AS (
    SELECT * FROM raw_snapshots UNION ALL BY NAME SELECT * FROM {{daily_documents}}
), all_offers AS (
    WITH raw_snapshots AS (SELECT * EXCLUDE (product_name) FROM all_snapshots)
    SELECT * FROM {{extended_history}}
)
SELECT * FROM (
    WITH offer_history AS (SELECT * FROM all_offers)
    SELECT 'new_offer' AS alert, offer_url, brand, model, body_id, last_seen_date AS seen_at,
           NULL::BIGINT AS previous_price, current_price
    FROM {{new_offer_alerts}}
    UNION ALL
    SELECT 'price_drop', offer_url, brand, model, body_id, check_date, previous_price, current_price
    FROM {{price_drop_alerts}}
)
