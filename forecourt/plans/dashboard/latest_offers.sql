SELECT * EXCLUDE (site),
       rank() OVER (PARTITION BY brand, model, body_id ORDER BY query_dttm DESC) AS rn
FROM offer_history
QUALIFY rn = 1
