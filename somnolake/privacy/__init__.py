"""Data access and masking for each role and clinic."""
