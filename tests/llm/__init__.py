"""Tests for the corpus operators. All texts, credentials and PII are synthetic."""
