"""Structured Streaming jobs that update tables and alerts as files reach a landing directory."""
