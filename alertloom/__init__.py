"""Turn streams of short public alerts into geocoded, classified, searchable documents."""

__version__ = "0.1.0"
