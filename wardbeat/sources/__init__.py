"""Data sources and sinks: tables, topics, buckets, archives and the alert database."""
