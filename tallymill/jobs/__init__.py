"""Batch jobs that persist their results to directories or tables and are safe to rerun."""
