"""Jobs: operators composed with their reads and writes."""
