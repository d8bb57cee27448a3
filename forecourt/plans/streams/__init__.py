"""Streaming jobs, run by replaying an input table."""
