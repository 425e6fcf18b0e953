"""The intake of received archives: each is accepted or rejected as a whole."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orgregistry.sinks import files
from orgregistry.sources import intake
from orgregistry.tables import Tables


def dump_intake(spark: SparkSession, root: str) -> DataFrame:
    """Decode received archives into records and say for each whether it was accepted.

    One damaged or unknown member rejects its archive. The records of accepted archives and
    the verdicts (with member and reason for rejected ones) are written into one folder and
    published together, so no reader sees a part of an archive.
    """
    members = Tables(spark, root).incoming_members
    folder = files.staging_folder(spark, "intake")
    intake.archive_verdicts(members).write.parquet(f"{folder}/verdicts")
    verdicts = spark.read.parquet(f"{folder}/verdicts")
    accepted = members.join(verdicts.where("accepted").select("archive_id"), "archive_id", "left_semi")
    intake.member_records(accepted).write.parquet(f"{folder}/records")
    files.publish(spark, "intake", folder)
    return verdicts.select("archive_id", "accepted", "reason", "member", "schema_version", "record_count")
