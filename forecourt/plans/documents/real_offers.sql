-- The offers really listed in parsed_documents (id, doc), which the including statement defines.
SELECT id, number,
       CASE coalesce(json_type(o, '/image/name'), 'absent') WHEN 'absent' THEN 'Неизвестно'
            WHEN 'VARCHAR' THEN o ->> '/image/name' END AS name,
       CASE WHEN regexp_full_match((o -> '/price')::VARCHAR, '-?[0-9]+|"[0-9]+"')
            THEN TRY_CAST(o ->> '/price' AS BIGINT)
            WHEN json_type(o, '/price') IS NULL THEN 0 END AS price,
       CASE coalesce(json_type(o, '/priceCurrency'), 'absent') WHEN 'absent' THEN 'RUR'
            WHEN 'VARCHAR' THEN o ->> '/priceCurrency' END AS currency,
       CASE coalesce(json_type(o, '/url'), 'absent') WHEN 'absent' THEN ''
            WHEN 'VARCHAR' THEN o ->> '/url' END AS url,
       CASE coalesce(json_type(o, '/image/creator/name'), 'absent') WHEN 'absent' THEN 'Неизвестно'
            WHEN 'VARCHAR' THEN o ->> '/image/creator/name' END AS seller,
       CASE coalesce(json_type(o, '/availability'), 'absent') WHEN 'absent' THEN ''
            WHEN 'VARCHAR' THEN o ->> '/availability' END AS availability,
       CASE coalesce(json_type(o, '/priceValidUntil'), 'absent') WHEN 'absent' THEN ''
            WHEN 'VARCHAR' THEN o ->> '/priceValidUntil' END AS price_valid_until
FROM (
    SELECT id, generate_subscripts(offers, 1) AS number, unnest(offers) AS o
    FROM (SELECT id, json_extract(doc, '$.offers.offers[*]') AS offers FROM parsed_documents)
)
WHERE json_type(o) = 'OBJECT'
  AND coalesce(json_type(o, '/image'), 'OBJECT') = 'OBJECT'
  AND coalesce(json_type(o, '/image/creator'), 'OBJECT') = 'OBJECT'
