WITH sightings AS (
    SELECT *, query_dttm > lag(query_dttm) OVER (PARTITION BY offer_url ORDER BY query_dttm)
                           + INTERVAL 72 HOUR AS returned
    FROM (SELECT DISTINCT offer_url, query_dttm FROM offer_history WHERE offer_url <> '')
), stays AS (
    SELECT *, count(*) FILTER (returned) OVER (PARTITION BY offer_url ORDER BY query_dttm) AS stay
    FROM sightings
)
SELECT offer_url, min(query_dttm) AS first_seen, max(query_dttm) AS last_seen,
       count(*) AS sightings, last_seen + INTERVAL 72 HOUR AS gone_at
FROM stays
GROUP BY offer_url, stay
HAVING gone_at < (SELECT max(query_dttm) FROM offer_history)
