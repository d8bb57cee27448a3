WITH parsed_documents AS (
    SELECT fetch_id AS id, TRY_CAST(document AS JSON) AS doc
    FROM {{select_product}}
    WHERE is_product
)
SELECT id AS fetch_id, * EXCLUDE (id) FROM {{real_offers}}
