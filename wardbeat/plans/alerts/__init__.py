"""Historical alerts, either recomputed from the lake or as originally published."""
