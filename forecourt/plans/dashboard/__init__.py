"""Dashboard datasets and charts."""
