"""Spark jobs that turn raw food-delivery orders into a clean warehouse table and its reports."""

__version__ = "0.1.0"
