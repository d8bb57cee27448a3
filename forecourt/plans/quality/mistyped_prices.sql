WITH priced AS (
    FROM offer_history WHERE offer_url <> '' AND offer_price > 0
), sightings AS (
    SELECT offer_url, query_dttm, last(offer_price ORDER BY offer_number, offer_price) AS price
    FROM priced GROUP BY ALL
), usual AS (
    SELECT offer_url, query_dttm, median(price) OVER (
        PARTITION BY offer_url ORDER BY query_dttm ROWS BETWEEN 3 PRECEDING AND 3 FOLLOWING
    ) AS usual_price
    FROM sightings QUALIFY count(*) OVER (PARTITION BY offer_url) >= 3
)
SELECT DISTINCT offer_url, query_dttm, offer_price, usual_price, offer_price / usual_price AS ratio,
       if(offer_price > usual_price, 'too_high', 'too_low') AS kind
FROM priced JOIN usual USING (offer_url, query_dttm)
WHERE offer_price NOT BETWEEN usual_price / 2 AND usual_price * 2
