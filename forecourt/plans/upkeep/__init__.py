"""Warehouse table maintenance: incremental updates, backups and retention."""
