WITH sightings AS (
    SELECT offer_url, query_dttm, last(offer_price ORDER BY offer_number, offer_price) AS price
    FROM offer_history
    WHERE offer_url <> '' AND offer_price > 0
    GROUP BY ALL
), runs AS (
    SELECT *, row_number() OVER (PARTITION BY offer_url ORDER BY query_dttm)
              - row_number() OVER (PARTITION BY offer_url, price ORDER BY query_dttm) AS run
    FROM sightings
)
SELECT offer_url, min(query_dttm) AS valid_from, lead(min(query_dttm)) OVER offer AS valid_to,
       max(query_dttm) AS last_seen, price, lag(price) OVER offer AS previous_price,
       count(*) AS sightings
FROM runs
GROUP BY offer_url, price, run
WINDOW offer AS (PARTITION BY offer_url ORDER BY min(query_dttm))
