SELECT snapshot_id, query_dttm,
       if(json_type(doc, '/offers/offerCount') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE'),
          doc ->> '/offers/offerCount', '') AS offer_count,
       if(json_type(doc, '/offers/lowPrice') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE'),
          doc ->> '/offers/lowPrice', '') AS min_price,
       if(json_type(doc, '/offers/highPrice') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE'),
          doc ->> '/offers/highPrice', '') AS max_price,
       condition, body_id, model, brand
FROM {{parsed_snapshots}}
