SELECT iso_code, count(DISTINCT offer_url) AS offers,
       count(DISTINCT nullif(creator_name, '')) AS dealer_count,
       min(offer_price) FILTER (offer_price > 0) AS min_price,
       offers / sum(offers) OVER () AS share
FROM (SELECT *, {{seller_region}} AS iso_code FROM {{latest_offers}} WHERE offer_url <> '')
GROUP BY iso_code
