"""Profiling and validation of messages on the room topics."""
