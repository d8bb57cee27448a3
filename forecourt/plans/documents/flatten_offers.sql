WITH parsed_documents AS (SELECT snapshot_id AS id, doc FROM {{parsed_snapshots}})
SELECT id AS snapshot_id, * EXCLUDE (id) FROM {{real_offers}}
