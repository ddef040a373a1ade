"""Structured Streaming jobs: incremental log loading, bucketed means, live pairs and roses."""
