"""Column expressions for LSNs, timezone-naive timestamps and warehouse types."""
