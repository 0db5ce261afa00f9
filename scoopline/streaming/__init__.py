"""Structured Streaming jobs: incremental enriched sales and daily revenue from ticket streams."""
