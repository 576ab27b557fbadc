"""Readers for tables, label files and the message bus."""
