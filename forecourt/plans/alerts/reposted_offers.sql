SELECT a.offer_url, brand, model, body_id, first_seen_date, current_price, original_url,
       (
           SELECT last(offer_price ORDER BY query_dttm, offer_number, offer_price)
           FROM offer_history AS h
           WHERE h.offer_url = original_url AND offer_price > 0
       ) AS original_price
FROM {{new_offer_alerts}} AS a JOIN {{same_car_groups}} USING (offer_url)
WHERE is_repost
