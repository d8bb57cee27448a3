SELECT * EXCLUDE (rn) FROM {{latest_offers}}
