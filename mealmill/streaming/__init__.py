"""Streaming jobs, which share their business rules and measures with the batch jobs."""
