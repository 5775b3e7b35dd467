"""Test helpers: synthetic data, result comparisons and a brute-force reference loader."""
