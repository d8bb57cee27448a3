SELECT * FROM offer_history
UNION ALL BY NAME
SELECT * EXCLUDE (snapshot_id) FROM {{explode_offers}}
