SELECT count(*) AS total_rows, min(query_dttm) AS first_record, max(query_dttm) AS last_record,
       avg(strlen(raw_json)) AS avg_json_size, max(strlen(raw_json)) AS max_json_size
FROM (
    SELECT query_dttm, raw_json FROM raw_snapshots
    UNION ALL
    SELECT query_dttm, raw_json FROM {{to_raw_snapshots}}
)
