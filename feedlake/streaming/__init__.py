"""Structured Streaming jobs over record streams: ingest, replay, retry
filtering, hourly counts and keyed latest state."""
