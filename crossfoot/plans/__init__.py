"""Batch jobs that run operators in sequence on stored tables and are safe to restart at any step."""
