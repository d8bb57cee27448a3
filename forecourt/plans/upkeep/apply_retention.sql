SELECT snapshot_id, source, query_dttm, (year(query_dttm) * 100 + month(query_dttm))::INT AS ym,
       strlen(raw_json) AS json_bytes
FROM raw_snapshots
WHERE query_dttm >= (SELECT max(query_dttm) - INTERVAL 30 DAY FROM raw_snapshots)
