-- Plain equalities let Spark carry a filter on the segment to both scans.
SELECT query_dttm, brand, model, body_id, product_name, total_offers, offer_number, offer_url,
       offer_price, availability, price_currency, price_valid_until, image_url, image_name,
       creator_name, 1L AS rn
FROM offer_history
JOIN (
    SELECT brand, model, body_id, max(query_dttm) AS query_dttm FROM offer_history GROUP BY ALL
) USING (brand, model, body_id, query_dttm)
