WITH declared AS (
    SELECT snapshot_id, source AS site, query_dttm, brand, model, body_id,
           if(json_type(doc, '/name') = 'VARCHAR', doc ->> '/name', '') AS product_name,
           CASE WHEN regexp_full_match((doc -> '/offers/offerCount')::VARCHAR, '-?[0-9]+|"[0-9]+"')
                THEN TRY_CAST(doc ->> '/offers/offerCount' AS BIGINT) END AS total_offers,
           json_extract(doc, '$.offers.offers[*]') AS offers
    FROM {{parsed_snapshots}}
    WHERE source = 'cars.example'
), positions AS (
    SELECT * EXCLUDE (offers), offers[offer_number] AS o
    FROM (
        SELECT *, unnest(generate_series(1, least(total_offers, 200))) AS offer_number
        FROM declared
        WHERE total_offers > 0
    )
)
SELECT * EXCLUDE (o),
       if(json_type(o, '/url') = 'VARCHAR', o ->> '/url', '') AS offer_url,
       coalesce(CASE WHEN regexp_full_match((o -> '/price')::VARCHAR, '-?[0-9]+|"[0-9]+"')
                     THEN TRY_CAST(o ->> '/price' AS BIGINT) END, 0) AS offer_price,
       if(json_type(o, '/availability') = 'VARCHAR', o ->> '/availability', '') AS availability,
       if(json_type(o, '/priceCurrency') = 'VARCHAR', o ->> '/priceCurrency', '')
           AS price_currency,
       if(json_type(o, '/priceValidUntil') = 'VARCHAR', o ->> '/priceValidUntil', '')
           AS price_valid_until,
       if(json_type(o, '/image/contentUrl') = 'VARCHAR', o ->> '/image/contentUrl', '')
           AS image_url,
       if(json_type(o, '/image/name') = 'VARCHAR', o ->> '/image/name', '') AS image_name,
       if(json_type(o, '/image/creator/name') = 'VARCHAR', o ->> '/image/creator/name', '')
           AS creator_name
FROM positions
