"""Structured Streaming jobs: feeds and API responses read as streams, kept current per micro-batch."""
