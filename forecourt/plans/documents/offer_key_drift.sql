WITH offers AS (
    SELECT source, snapshot_id, query_dttm, unnest(json_extract(doc, '$.offers.offers[*]')) AS o
    FROM {{parsed_snapshots}}
), members AS (
    SELECT *, unnest(json_keys(o)) AS key_name, unnest(json_type(o, '$.*')) AS kind
    FROM offers
    WHERE json_type(o) = 'OBJECT'
)
SELECT source, key_name,
       CASE WHEN kind = 'VARCHAR' THEN 'string'
            WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(kind)
       END AS value_type,
       count(*) AS occurrences, count(DISTINCT snapshot_id) AS snapshots,
       min(query_dttm) AS first_seen, max(query_dttm) AS last_seen
FROM members
GROUP BY ALL
