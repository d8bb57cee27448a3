SELECT offer_url,
       min(query_dttm) OVER offer AS first_seen,
       query_dttm AS last_seen,
       count(*) OVER offer AS sightings,
       min(offer_price) FILTER (offer_price > 0) OVER offer AS lowest_price,
       offer_price AS current_price, creator_name, availability
FROM {{extended_history}}
WHERE offer_url <> ''
WINDOW offer AS (PARTITION BY offer_url)
QUALIFY sightings = row_number() OVER (
    offer ORDER BY query_dttm, offer_number, offer_price, creator_name, availability
)
