"""SparkSession factory for the CLI. The library itself works with any session."""

from pyspark.sql import SparkSession


def get_session(app_name: str) -> SparkSession:
    """Get or create a session, leaving master, memory and partition counts to ``spark-submit``."""
    return (
        SparkSession.builder.appName(app_name)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .config("spark.ui.enabled", "false")
        # Capturing the Python call site costs milliseconds per column expression in every batch.
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .getOrCreate()
    )
