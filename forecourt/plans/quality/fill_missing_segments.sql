SELECT o.offer_url, o.query_dttm, d.brand, d.model, d.body_id, d.query_dttm AS donor_dttm
FROM (
    SELECT DISTINCT offer_url, query_dttm FROM offer_history WHERE offer_url <> '' AND brand = ''
) AS o
LEFT JOIN offer_history AS d ON d.offer_url = o.offer_url AND d.brand <> ''
QUALIFY row_number() OVER (
    PARTITION BY o.offer_url, o.query_dttm
    ORDER BY abs(epoch_us(d.query_dttm) - epoch_us(o.query_dttm)),
             d.query_dttm, d.brand, d.model, d.body_id
) = 1
