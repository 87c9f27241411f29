"""Structured Streaming jobs: the producer, the consumers and the live tables."""
