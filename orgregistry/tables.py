"""Access to the input tables of a registry folder.

A folder holds one Parquet dataset per table (``<folder>/<name>.parquet``). Scans
are lazy, so filters and projections applied later reach the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLE_NAMES = (
    "raw_records", "release_pages", "companions", "issues", "issue_comments",
    "known_links", "code_labels", "search_requests", "snapshot_writes", "current_switches",
    "incoming_members",
)


class Tables:
    """Lazy readers for the tables of one folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        from orgregistry.sinks.files import qualified

        self.root = qualified(spark, root.rstrip("/"))

    def path(self, name: str) -> str:
        return f"{self.root}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLE_NAMES:
            return self.read(name)
        raise AttributeError(name)

    def stream(self, name: str, max_bytes_per_trigger: int = 1 << 30) -> DataFrame:
        """A table read as a stream of its files, with the schema of the stored table.

        Batches are limited by size, not by number of files: every batch has fixed costs, so
        a table in many small files must not take as many batches.

        A table stored as a folder of part files streams that folder; a table
        stored as a single file streams its folder, restricted to that file name.
        """
        from orgregistry.sinks.files import stored_state

        path = self.path(name)
        schema = self.spark.read.parquet(path).schema
        reader = (self.spark.readStream.schema(schema)
                  .option("maxBytesPerTrigger", max_bytes_per_trigger))
        _, _, folders, _ = stored_state(self.spark, path)
        if folders:
            return reader.parquet(path)
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(self.root)
