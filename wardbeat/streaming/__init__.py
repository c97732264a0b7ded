"""Structured Streaming stages and the runner that starts and monitors them."""
