"""Data quality, maintenance and patient assignment queries for the readings data lake."""
