"""Session settings and shared-storage helpers.

Jobs that write (published datasets, checkpoints) put their output under the
folder the cluster names in ``spark.checkpoint.dir``; the library never falls back
to a machine-local folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: UTC timestamps, adaptive execution with skew
# handling, and Arrow for the one vectorized UDF.
RECOMMENDED_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.parquet.filterPushdown": "true",
    # Joins whose small side measures below this after a shuffle become broadcast
    # joins at run time; larger sides keep a shuffled join.
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64MB",
    # Record text is parsed per row, which costs far more than reading it, so small
    # inputs are still split across all cores.
    "spark.sql.files.openCostInBytes": "1MB",
}


def build_session(master: str | None = None, app_name: str = "orgregistry",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with :data:`RECOMMENDED_CONF` plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as configured on the session."""
    path = spark.sparkContext.getCheckpointDir()
    if not path:
        path = spark.conf.get("spark.checkpoint.dir", None)
        if path:
            spark.sparkContext.setCheckpointDir(path)
            path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; jobs that write need a shared folder")
    return path


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder below the shared folder, one per call."""
    return f"{shared_dir(spark).rstrip('/')}/orgregistry/{name}-{uuid.uuid4().hex}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as a Parquet table in a fresh folder of the shared folder.

    Reading the written table back cuts the lineage (a lost executor never forces
    recomputation upstream) and, unlike ``Dataset.checkpoint``, carries no claim
    about its partitioning into later joins.
    """
    folder = fresh_dir(df.sparkSession, "stage")
    df.write.parquet(folder)
    return df.sparkSession.read.parquet(folder)
