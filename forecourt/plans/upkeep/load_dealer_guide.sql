SELECT *,
       CASE WHEN replace(dealer_name, ' ', '') = '' THEN 'blank_name'
            WHEN count(*) OVER (PARTITION BY dealer_name) > 1 THEN 'conflict'
            WHEN NOT (lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180) THEN 'bad_position'
            ELSE 'accepted'
       END AS verdict
FROM (SELECT *, count(*) AS copies FROM dealers GROUP BY ALL)
