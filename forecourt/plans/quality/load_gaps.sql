WITH segments AS (
    SELECT brand, model, body_id, list(DISTINCT query_dttm::DATE) AS loaded,
           (SELECT max(query_dttm)::DATE FROM header_history) AS newest
    FROM header_history
    WHERE brand <> ''
    GROUP BY brand, model, body_id
), expected AS (
    SELECT *, unnest(generate_series(list_min(loaded), newest, INTERVAL 1 DAY))::DATE AS day
    FROM segments
), missing AS (
    SELECT *, day - row_number() OVER (PARTITION BY brand, model, body_id ORDER BY day)::INT AS gap
    FROM expected
    WHERE NOT list_contains(loaded, day)
)
SELECT brand, model, body_id, min(day) AS gap_start, max(day) AS gap_end, count(*) AS missing_days,
       bool_or(day = newest) AS is_open
FROM missing
GROUP BY brand, model, body_id, gap
