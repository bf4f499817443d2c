"""Structured Streaming jobs with exactly-once, restartable merges into day/bucket partitions."""
