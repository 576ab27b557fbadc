"""Batch jobs. Each takes paths, writes its output tables and returns the written data."""
