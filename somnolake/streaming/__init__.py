"""Structured Streaming jobs that update tables incrementally.

Rows can arrive months late and must still be processed, so no job uses a watermark. Every job can
be stopped at any point and restarted without losing or duplicating rows.
"""
