"""Structured Streaming jobs: landing export files as they arrive, and keeping the silver
orders, daily sales totals and customer history current from landed rows read as a
stream. Progress lives in checkpoints, so a restart neither loses nor repeats work."""
