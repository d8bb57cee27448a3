WITH sightings AS (
    SELECT *
    FROM offer_history
    WHERE offer_url <> '' AND availability <> ''
    QUALIFY row_number() OVER (
        PARTITION BY offer_url, query_dttm ORDER BY (offer_number, offer_price, availability) DESC
    ) = 1
), run_starts AS (
    SELECT *, lag(availability) OVER (PARTITION BY offer_url ORDER BY query_dttm) AS from_state
    FROM sightings
    QUALIFY from_state IS DISTINCT FROM availability
)
SELECT offer_url, query_dttm AS changed_at, from_state, availability AS to_state,
       query_dttm::DATE - lag(query_dttm::DATE) OVER (PARTITION BY offer_url ORDER BY query_dttm)
           AS days_in_state,
       offer_price
FROM run_starts
QUALIFY days_in_state IS NOT NULL
