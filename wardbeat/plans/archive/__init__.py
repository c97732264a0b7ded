"""Integrity checks, content queries and maintenance for the archive bucket."""
