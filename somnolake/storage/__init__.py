"""Storage layer: atomically published Parquet folders and scratch space."""
