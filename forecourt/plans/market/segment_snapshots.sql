SELECT *, row_number() OVER segment AS snapshot_number,
       lag(query_dttm) OVER segment AS previous_dttm, lead(query_dttm) OVER segment AS next_dttm
FROM (SELECT DISTINCT brand, model, body_id, query_dttm FROM offer_history WHERE brand <> '')
WINDOW segment AS (PARTITION BY brand, model, body_id ORDER BY query_dttm)
