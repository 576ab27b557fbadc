"""Input and output paths for a single job run."""

from pyspark.sql import SparkSession

from alertloom import folders
from alertloom.sources.tables import table_path


class Workspace:
    """Resolves inputs in a read-only data directory and outputs in a new shared directory."""

    def __init__(self, spark: SparkSession, data_dir: str, job_name: str):
        self._data_dir = data_dir
        self._folder = folders.new_work_dir_path(spark, job_name)

    def table(self, name: str) -> str:
        """Return the path of an input table."""
        return table_path(self._data_dir, name)

    def output(self, name: str) -> str:
        """Return the path of the named output for this run."""
        return folders.join_path(self._folder, name)

    def outputs(self, *names: str) -> dict[str, str]:
        """Return output paths keyed by name, to pass to a job as keyword arguments."""
        return {name: self.output(name) for name in names}
