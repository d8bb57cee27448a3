"""Readers and writers for input tables, warehouse tables, CSV, JSON and HTTP."""
