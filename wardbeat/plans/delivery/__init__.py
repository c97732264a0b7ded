"""Message delivery diagnostics: late data, idle partitions, consumer lag and device clock drift."""
