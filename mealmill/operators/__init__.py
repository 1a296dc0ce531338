"""Reusable DataFrame transformations for composing jobs."""
