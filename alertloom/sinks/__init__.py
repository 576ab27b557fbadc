"""Sinks that produce correct results when a job is interrupted, retried or rerun."""
