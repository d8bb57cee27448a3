"""Ingestion of the URL list and its downloaded pages into raw snapshots."""
