SELECT snapshot_id,
       CASE WHEN regexp_full_match((o -> '/offerCount')::VARCHAR, '-?[0-9]+|"[0-9]+"')
            THEN TRY_CAST(o ->> '/offerCount' AS BIGINT)
            WHEN NOT json_exists(o, '/offerCount') THEN 0 END AS offer_count,
       CASE WHEN regexp_full_match((o -> '/lowPrice')::VARCHAR, '-?[0-9]+|"[0-9]+"')
            THEN TRY_CAST(o ->> '/lowPrice' AS BIGINT)
            WHEN NOT json_exists(o, '/lowPrice') THEN 0 END AS low_price,
       CASE WHEN regexp_full_match((o -> '/highPrice')::VARCHAR, '-?[0-9]+|"[0-9]+"')
            THEN TRY_CAST(o ->> '/highPrice' AS BIGINT)
            WHEN NOT json_exists(o, '/highPrice') THEN 0 END AS high_price,
       CASE WHEN json_type(o, '/priceCurrency') = 'VARCHAR' THEN o ->> '/priceCurrency'
            WHEN NOT json_exists(o, '/priceCurrency') THEN 'RUR' END AS currency,
       CASE WHEN json_type(r, '/ratingValue') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN TRY_CAST(r ->> '/ratingValue' AS DOUBLE)
            WHEN NOT json_exists(r, '/ratingValue') THEN 0 END AS rating_value,
       CASE WHEN regexp_full_match((r -> '/reviewCount')::VARCHAR, '-?[0-9]+|"[0-9]+"')
            THEN TRY_CAST(r ->> '/reviewCount' AS BIGINT)
            WHEN NOT json_exists(r, '/reviewCount') THEN 0 END AS review_count
FROM (
    SELECT snapshot_id,
           if(json_type(doc, '/offers') = 'OBJECT', json_extract(doc, '/offers'), NULL) AS o,
           if(json_type(doc, '/aggregateRating') = 'OBJECT',
              json_extract(doc, '/aggregateRating'), NULL) AS r
    FROM {{parsed_snapshots}}
)
