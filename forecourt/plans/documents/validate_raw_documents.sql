WITH counted AS (
    SELECT snapshot_id, doc,
           if(json_type(doc, '/offers/offers') = 'ARRAY',
              json_extract(doc, '$.offers.offers[*]'), NULL) AS offers,
           if(json_type(doc, '/offers/offerCount') IN ('BIGINT', 'UBIGINT'),
              TRY_CAST(doc ->> '/offers/offerCount' AS HUGEINT), NULL) AS declared
    FROM {{parsed_snapshots}}
), checked AS (
    SELECT *, len(offers) AS listed,
           len(offers) - len(list_filter(offers, lambda o:
               json_type(o, '/url') = 'VARCHAR' AND (o ->> '/url') <> ''
               AND json_type(o, '/price') = 'UBIGINT' AND (o ->> '/price') <> '0'
           )) AS bad_offers
    FROM counted
)
SELECT snapshot_id,
       CASE WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'invalid_json'
            WHEN (doc ->> '/@type') IS DISTINCT FROM 'Product' THEN 'not_product'
            WHEN listed IS NULL THEN 'no_offer_list'
            WHEN coalesce(declared, -1) < 0 THEN 'bad_count'
            WHEN declared <> listed THEN 'count_mismatch'
            WHEN declared > 200 THEN 'over_cap'
            WHEN bad_offers > 0 THEN 'bad_offers'
            ELSE 'ok'
       END AS verdict,
       listed, bad_offers
FROM checked
