"""The sales model: staging, dimensions, fact, marts, checks, merges, load jobs and models."""
