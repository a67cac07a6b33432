"""Structured Streaming jobs over the landed response log and the fact table."""
