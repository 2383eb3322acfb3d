"""Idempotent batch jobs that take folder paths as arguments and write their results to storage."""
