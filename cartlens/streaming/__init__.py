"""Structured Streaming jobs over the till feed and the request logs."""
