SELECT * EXCLUDE (is_price_drop, updated_at)
FROM {{price_changes}}
WHERE offer_url <> '' AND 0 < current_price AND current_price < previous_price
