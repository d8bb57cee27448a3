SELECT day, iso_code, brand, count(*) AS observations, min(offer_price) AS min_price,
       avg(offer_price) AS mean_price, max(offer_price) AS max_price
FROM (
    SELECT DISTINCT offer_url, query_dttm, day, offer_price, brand, creator_name,
           {{seller_region}} AS iso_code
    FROM {{priced_listings}}
)
GROUP BY ALL
