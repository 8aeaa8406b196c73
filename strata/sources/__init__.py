"""Readers: landed tables, CSV and database extracts, partitioned landing folders, seeds."""
