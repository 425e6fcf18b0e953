"""Maintaining the latest companion entity per registry id as fetches stream in.

A streaming aggregation keeps, per (source, registry_id), the entity with the
highest ``ingest_seq`` in the state store (checkpointed, so a restart resumes
without losing or replaying state). Each micro-batch emits the keys it changed
(update mode) and writes them into a folder named by the batch id; replaying a
batch overwrites its own folder. Once the stream has been read to its end, the batches
since the last version of the companion table are merged into a new version, so a run
costs its own batches and one pass over the table, and a late fetch with a lower
``ingest_seq`` never replaces a newer one.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orgregistry.streaming.issue_links import stream_folder
from orgregistry.sinks.files import _fs
from orgregistry.tables import Tables

ENTITY = ("companion_id", "ingest_seq", "works_count", "cited_by_count", "updated_date")
SCHEMA = ("source string, registry_id string, companion_id string, ingest_seq bigint, "
          "works_count bigint, cited_by_count bigint, updated_date timestamp_ntz")


def latest_entity(rows: DataFrame) -> DataFrame:
    """The highest-``ingest_seq`` entity per (source, registry_id), by partial aggregation."""
    entity = F.struct(F.col("id").alias("companion_id"), "ingest_seq", "works_count",
                      "cited_by_count", "updated_date")
    return (rows.where(F.col("registry_id").isNotNull())
            .groupBy("source", "registry_id")
            .agg(F.max_by(entity, F.col("ingest_seq")).alias("e"))
            .select("source", "registry_id", *[F.col(f"e.{c}").alias(c) for c in ENTITY]))


def _finished(path: str) -> dict[int, str]:
    """Completely written folders below ``path`` by the batch number that starts their name."""
    from pyarrow.fs import FileSelector, FileType

    fs, local = _fs(path)
    names = [i.base_name for i in fs.get_file_info(FileSelector(local, allow_not_found=True))]
    names = [n for n in names if fs.get_file_info(f"{local}/{n}/_SUCCESS").type == FileType.File]
    return {int(n.removeprefix("batch_id=").split("-")[0]): f"{path}/{n}" for n in names}


def upsert_table(spark: SparkSession, folder: str) -> DataFrame:
    """The companion table below ``folder`` after merging the batches it has not seen."""
    batches, versions = _finished(f"{folder}/updates"), _finished(f"{folder}/table")
    seen = max(versions, default=-1)
    fresh = [path for number, path in batches.items() if number > seen]
    if fresh:
        known = [versions[seen]] if versions else []
        entity = F.struct(*[F.col(c) for c in ENTITY])
        merged = (spark.read.schema(SCHEMA).parquet(*fresh, *known).groupBy("source", "registry_id")
                  .agg(F.max_by(entity, F.col("ingest_seq")).alias("e"))
                  .select("source", "registry_id", *[F.col(f"e.{c}").alias(c) for c in ENTITY]))
        seen = max(batches)
        versions[seen] = f"{folder}/table/{seen}-{uuid.uuid4().hex}"
        merged.write.parquet(versions[seen])
    return spark.read.schema(SCHEMA).parquet(versions[seen]) if versions else spark.createDataFrame([], SCHEMA)


def streaming_companion_latest(spark: SparkSession, root: str, max_bytes_per_trigger: int = 1 << 30) -> DataFrame:
    """The latest entity per (source, registry id) after reading the companion stream to its end."""
    tables = Tables(spark, root)
    folder = stream_folder(spark, "companion-latest", root)
    stream = tables.stream("companions", max_bytes_per_trigger)
    updates = latest_entity(stream)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{folder}/updates/batch_id={batch_id}")

    query = (updates.writeStream.outputMode("update").foreachBatch(write)
             .option("checkpointLocation", f"{folder}/_checkpoints/latest")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return upsert_table(spark, folder)
