"""Source readers for CSV, JSON and workbook files, and for typed extracts."""
