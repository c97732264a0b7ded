"""Batch jobs that clean, merge, compact, move or export stored data. They write output and never modify their input."""
