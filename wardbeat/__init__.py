"""Alerting, archiving and analytics for bedside ECG telemetry on Apache Spark."""
