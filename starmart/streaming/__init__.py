"""Structured Streaming jobs: staging, daily deliveries, review scores, order lines."""
