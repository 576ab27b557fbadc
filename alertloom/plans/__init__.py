"""Named queries. Each takes a SparkSession and a data directory and returns a DataFrame.

The data directory is read-only and holds the tables in ``schemas.TABLES`` as ``NAME.parquet``.
A query that runs a job gives it a new output directory under ``spark.checkpoint.dir``.
"""
