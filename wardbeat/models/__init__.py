"""Models trained on lake readings and alert history."""
