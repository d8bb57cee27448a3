SELECT *
FROM {{latest_offers}}
WHERE brand IN ('velmora', 'dormora', 'd''orvo') AND model IN ('m3', 't27')
