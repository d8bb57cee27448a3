SELECT count(*) AS total_rows, max(query_dttm) AS last_insert_time,
       last(strlen(raw_json) ORDER BY query_dttm, strlen(raw_json)) AS last_json_size
FROM raw_snapshots
WHERE source = 'cars.example'
