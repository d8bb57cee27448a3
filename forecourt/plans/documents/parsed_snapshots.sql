SELECT *, {{strict_json}} AS doc FROM raw_snapshots
