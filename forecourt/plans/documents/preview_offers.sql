SELECT snapshot_id, number, name, price, currency, seller, left(url, 60) AS short_url,
       price_valid_until, greatest(count(*) OVER (PARTITION BY snapshot_id) - 10, 0) AS remaining
FROM {{flatten_offers}}
QUALIFY row_number() OVER (PARTITION BY snapshot_id ORDER BY number) <= 10
