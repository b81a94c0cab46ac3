"""Column expressions: wire format, UTC time buckets, gauge bands and geography."""
