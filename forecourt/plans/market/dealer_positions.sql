SELECT dealer_name, lat, lon
FROM dealers
WHERE lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180 AND NOT (lat = 0 AND lon = 0)
QUALIFY row_number() OVER (PARTITION BY dealer_name ORDER BY lat, lon) = 1
