"""Batch jobs: each reads from the data lake, applies operators and writes the results back."""
