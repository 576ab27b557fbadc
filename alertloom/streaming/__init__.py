"""Streaming jobs that consume the message bus. Each takes locations and returns a ``StreamJob``."""
