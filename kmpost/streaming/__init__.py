"""Structured Streaming jobs: counters over the logs, continuous answers, and upserted tables."""
