"""Transformation of raw snapshots into offers, headers and per-document summaries."""
