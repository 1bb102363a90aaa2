"""End-to-end jobs, one module per domain."""
