"""Models trained on the data lake and the alert history."""
