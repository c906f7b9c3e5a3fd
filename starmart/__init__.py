"""Marketplace sales warehouse on Spark: staging, dimensions, fact, marts and checks."""
