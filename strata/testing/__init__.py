"""Helpers for comparing a Spark result with an independent statement of it."""
