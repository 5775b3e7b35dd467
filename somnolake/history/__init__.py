"""Change tracking: latest record per key, upserts and SCD Type 2 history."""
