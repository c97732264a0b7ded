"""Shared column expressions for timestamps, JSON, signals, text and object names."""
