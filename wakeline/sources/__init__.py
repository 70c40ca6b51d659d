"""Data sources: database connections, Parquet extracts and JSON Lines."""
