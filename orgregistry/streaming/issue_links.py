"""Keeping the issue link map current while issues and comments arrive as streams.

Both inputs are read with Structured Streaming. Each micro-batch extracts the
mentions of subset keys (the three rules) and the issue numbers it has seen, and
writes them into a folder named by the batch id, overwriting it; a batch replayed
after a restart therefore replaces its own output instead of doubling it, and the
checkpoint records which batches are done. The link map is the merge of all
batches' findings with the stored map, so arrival order and batch boundaries do
not matter, and a comment that arrives before its issue links once the issue
has been seen.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orgregistry.operators import links as ops
from orgregistry.plans.context import Registry
from orgregistry.sinks.files import _fs, publication_root


def stream_folder(spark: SparkSession, name: str, root: str) -> str:
    """The folder of one stream's checkpoints and batch outputs for one input folder."""
    tag = hashlib.sha1(root.rstrip("/").encode()).hexdigest()[:12]
    return f"{publication_root(spark)}/streams/{name}-{tag}"


def _batch_writer(folder: str, build):
    def write(batch: DataFrame, batch_id: int) -> None:
        build(batch).write.mode("overwrite").parquet(f"{folder}/batch_id={batch_id}")
    return write


def _run(stream: DataFrame, folder: str, name: str, build) -> None:
    query = (stream.writeStream.foreachBatch(_batch_writer(f"{folder}/{name}", build))
             .option("checkpointLocation", f"{folder}/_checkpoints/{name}")
             .trigger(availableNow=True).start())
    query.awaitTermination()


def _read(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """All batch outputs below ``path``; none before the first batch has been written."""
    from pyarrow.fs import FileSelector, FileType

    fs, local = _fs(path)
    if fs.get_file_info(local).type != FileType.Directory or not any(
            info.base_name.startswith("batch_id=") for info in fs.get_file_info(FileSelector(local))):
        return spark.createDataFrame([], schema)
    names = [part.split()[0] for part in schema.split(",")]
    return spark.read.schema(schema).parquet(path).select(*names)


def streaming_issue_links(spark: SparkSession, root: str, max_bytes_per_trigger: int = 1 << 30) -> DataFrame:
    """The merged link map after reading the issue and comment streams to their end."""
    reg = Registry.shared(spark, root)
    keys = reg.newest_subset.select("key").distinct()
    folder = stream_folder(spark, "issue-links", root)
    issues = reg.tables.stream("issues", max_bytes_per_trigger)
    comments = reg.tables.stream("issue_comments", max_bytes_per_trigger)

    def from_issues(batch: DataFrame) -> DataFrame:
        found = (ops.title_mentions(batch).withColumn("r", F.lit(1))
                 .unionByName(ops.body_mentions(batch).withColumn("r", F.lit(2))))
        seen = batch.select(F.lit(None).cast("string").alias("key"), "number", F.lit(0).alias("r"))
        return found.unionByName(seen)

    def from_comments(batch: DataFrame) -> DataFrame:
        return ops.comment_mentions(batch).withColumn("r", F.lit(3))

    _run(issues, folder, "issues", from_issues)
    _run(comments, folder, "comments", from_comments)

    schema = "key string, number bigint, r int"
    rows = _read(spark, f"{folder}/issues", schema).unionByName(_read(spark, f"{folder}/comments", schema))
    existing = rows.where(F.col("r") == 0).select("number").distinct()
    # Batches keep every mention: a key may join the subset after the issue was read.
    found = (ops.links_to_keys(rows.where("r = 1"), keys).withColumn("r", F.lit(1))
             .unionByName(ops.links_to_keys(rows.where("r = 2"), keys).withColumn("r", F.lit(2)))
             .unionByName(ops.links_to_leading_keys(rows.where("r = 3"), keys).withColumn("r", F.lit(3))))
    fresh = (found.join(existing, "number", "left_semi")
             .join(ops.known_pairs(reg.tables.known_links), ["key", "number"], "left_anti")
             .groupBy("key", "number").agg(F.min("r").alias("r")))
    return ops.merge_issue_links(reg.tables.known_links, fresh)
