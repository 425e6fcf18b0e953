"""Run one registry job from the command line and write its result as Parquet.

    python -m orgregistry.cli region_subset hdfs:///data/registry hdfs:///out/subset \\
        --conf spark.checkpoint.dir=hdfs:///shared/registry-work

The job name is the name of a function in one of the job modules; the input folder
holds the tables, the output folder must not exist yet.
"""

from __future__ import annotations

import argparse
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from orgregistry.plans import browse, companions, curation, history, publish, records
from orgregistry.session import build_session
from orgregistry.sources import archives

MODULES = (records, browse, companions, curation, history, publish)


def find_job(name: str) -> Callable[[SparkSession, str], DataFrame]:
    """The job function called ``name``; streaming jobs live in their own modules."""
    if name in ("streaming_issue_links", "streaming_companion_latest"):
        from orgregistry.streaming import companions as stream_companions
        from orgregistry.streaming import issue_links as stream_links

        return getattr(stream_links if name == "streaming_issue_links" else stream_companions, name)
    if name == "read_dump_archives":
        return archives.read_dump_archives
    for module in MODULES:
        job = getattr(module, name, None)
        if callable(job) and not name.startswith("_"):
            return job
    raise SystemExit(f"unknown job: {name}")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description="Run one registry job.")
    parser.add_argument("job")
    parser.add_argument("input", help="folder of input tables (or of archives for read_dump_archives)")
    parser.add_argument("output", help="new folder for the result, written as Parquet")
    parser.add_argument("--master", default=None)
    parser.add_argument("--conf", action="append", default=[], help="key=value session setting")
    args = parser.parse_args(argv)
    conf = dict(item.split("=", 1) for item in args.conf)
    spark = build_session(args.master, conf=conf)
    checkpoint_dir = conf.get("spark.checkpoint.dir")
    if checkpoint_dir and not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    find_job(args.job)(spark, args.input).write.mode("errorifexists").parquet(args.output)


if __name__ == "__main__":
    main()
