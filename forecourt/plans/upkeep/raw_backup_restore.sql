SELECT * EXCLUDE (raw_json), sha256(raw_json) AS json_sha256 FROM raw_snapshots
