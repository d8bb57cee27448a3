WITH blocks AS (
    SELECT *, {{strict_json}} AS doc
    FROM (SELECT fetch_id, block_index, block AS raw_json FROM {{extract_jsonld_blocks}})
), described AS (
    SELECT fetch_id, block_index,
           coalesce(json_extract_string(doc, '/@type') = 'Product', false) AS is_product,
           raw_json AS document,
           length(raw_json) AS json_size,
           CASE WHEN json_type(doc, '/name') IS NULL THEN 'Неизвестно'
                WHEN json_type(doc, '/name') = 'VARCHAR' THEN json_extract_string(doc, '/name')
           END AS product_name
    FROM blocks
    WHERE len(json_keys(doc)) > 0
)
SELECT *
FROM described
WHERE is_product OR block_index = 0
QUALIFY row_number() OVER (PARTITION BY fetch_id ORDER BY is_product DESC, block_index) = 1
