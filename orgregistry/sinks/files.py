"""Writing published datasets to shared storage and reading them back.

Every write goes to a fresh folder below the cluster's shared folder
(``spark.checkpoint.dir``), so a failed or repeated run never leaves a mix of old
and new files. A dataset becomes visible only when its ``CURRENT`` pointer is
replaced, which happens after all of its files are complete.

Files are opened through ``pyarrow.fs``, which resolves local, HDFS and object
store URIs alike, so the same code runs on executors of any cluster.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator

import pandas as pd
import pyarrow.fs as pafs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orgregistry.session import shared_dir

POINTER = "CURRENT"


def _arrow_uri(uri: str) -> str:
    """``uri`` with the scheme name that Arrow knows for the same store."""
    scheme, mark, rest = uri.partition("://")
    return f"s3://{rest}" if mark and scheme in ("s3a", "s3n") else uri


def _fs(uri: str) -> tuple[pafs.FileSystem, str]:
    if "://" not in uri and uri.startswith("file:"):
        uri = "file://" + uri[len("file:"):]
    uri = _arrow_uri(uri)
    if "://" not in uri:
        return pafs.LocalFileSystem(), uri
    return pafs.FileSystem.from_uri(uri)


def qualified(spark: SparkSession, path: str) -> str:
    """``path`` with the scheme of the cluster's default filesystem where it has none."""
    hadoop = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(hadoop).toString()


def stored_state(spark: SparkSession, path: str) -> tuple | None:
    """Bytes, files, folders and last change of what is stored at ``path``; None if nothing is.

    Asked of Spark's own filesystem, so any path that Spark can read will do.
    """
    hadoop = spark._jvm.org.apache.hadoop.fs.Path(path)
    store = hadoop.getFileSystem(spark._jsc.hadoopConfiguration())
    if not store.exists(hadoop):
        return None
    size = store.getContentSummary(hadoop)
    return (size.getLength(), size.getFileCount(), size.getDirectoryCount(),
            store.getFileStatus(hadoop).getModificationTime())


def write_text_file(uri: str, text: str) -> None:
    """Write one UTF-8 text file, replacing it in a single rename when possible."""
    fs, path = _fs(uri)
    fs.create_dir(path.rsplit("/", 1)[0], recursive=True)
    tmp = f"{path}.{uuid.uuid4().hex}.tmp"
    with fs.open_output_stream(tmp) as out:
        out.write(text.encode("utf-8"))
    fs.move(tmp, path)


def read_text_file(uri: str) -> str | None:
    fs, path = _fs(uri)
    if fs.get_file_info(path).type == pafs.FileType.NotFound:
        return None
    with fs.open_input_stream(path) as src:
        return src.read().decode("utf-8")


def publication_root(spark: SparkSession) -> str:
    """The folder holding every published dataset of this deployment."""
    return f"{shared_dir(spark).rstrip('/')}/orgregistry/published"


def publish(spark: SparkSession, name: str, folder: str) -> None:
    """Point dataset ``name`` at a completely written ``folder`` (the switch-over)."""
    write_text_file(f"{publication_root(spark)}/{name}/{POINTER}", folder + "\n")


def published_folder(spark: SparkSession, name: str) -> str | None:
    """The folder dataset ``name`` currently points at, or None before the first run."""
    text = read_text_file(f"{publication_root(spark)}/{name}/{POINTER}")
    return text.strip() if text else None


def staging_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder for the next version of dataset ``name``."""
    return f"{publication_root(spark)}/{name}/v-{uuid.uuid4().hex}"


def write_table(spark: SparkSession, df: DataFrame, name: str,
                sort_by: list[Column] | None = None, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as a new Parquet version of dataset ``name``, publish it, read it back.

    ``sort_by`` orders rows within the written files (a global sort, so the part
    files are in order one after another).
    """
    folder = staging_folder(spark, name)
    out = df.orderBy(*sort_by) if sort_by else df
    writer = out.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(folder)
    publish(spark, name, folder)
    return spark.read.parquet(folder)


def read_lines(spark: SparkSession, folder: str, line_sep: str = "\n") -> DataFrame:
    """Lines of every file in ``folder`` with their 1-based number over the dataset.

    Files are read whole by one task each (part files are bounded by the writer),
    in file-name order; the dataset-wide number is the line's number within its
    file plus the lines of all earlier files, from a table of per-file counts.
    Columns: file_name, line_no, line.
    """
    files = (spark.read.format("binaryFile").load(folder)
             .where(~F.regexp_extract(F.col("path"), r"[^/]*$", 0).rlike(r"^[._]"))
             .select("path", "content"))

    def split(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"]):
                text = bytes(content).decode("utf-8")
                lines = text.split(line_sep)
                if lines and lines[-1] == "":
                    lines.pop()
                yield pd.DataFrame({"path": path, "n": range(1, len(lines) + 1), "line": lines})

    lines = files.mapInPandas(split, "path string, n long, line string")
    counts = lines.groupBy("path").agg(F.count(F.lit(1)).alias("_c"))
    from pyspark.sql import Window

    before = Window.orderBy("path").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("path", F.coalesce(F.sum("_c").over(before), F.lit(0)).alias("_off"))
    return (lines.join(F.broadcast(offsets), "path")
            .select(F.regexp_extract("path", r"[^/]*$", 0).alias("file_name"),
                    (F.col("_off") + F.col("n")).alias("line_no"), "line"))


def indent_json(raw: str) -> str:
    """A compact JSON record as two-space indented text with a final newline.

    Key order, nulls and unknown fields are kept and non-ASCII characters are
    written as themselves.
    """
    return json.dumps(json.loads(raw), indent=2, ensure_ascii=False) + "\n"


def write_keyed_files(records: DataFrame, folder: str) -> int:
    """Write one ``<key>.json`` file per row of ``records`` (key, raw) into ``folder``.

    Each executor task writes its own rows straight to shared storage; the folder
    is new, so no file of an earlier run survives. Returns the number of files.
    """
    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        written = 0
        for batch in batches:
            for key, raw in zip(batch["key"], batch["raw"]):
                write_text_file(f"{folder}/{key}.json", indent_json(raw))
                written += 1
        yield pd.DataFrame({"n": [written]})

    done = records.select("key", "raw").mapInPandas(write, "n long")
    return int(done.agg(F.sum("n")).first()[0] or 0)


def read_keyed_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every file of a keyed folder as (file_name, content)."""
    return (spark.read.text(folder, wholetext=True)
            .select(F.col("_metadata.file_name").alias("file_name"), F.col("value").alias("content")))


def list_keys(spark: SparkSession, folder: str, suffix: str = ".json") -> DataFrame:
    """The keys of a keyed folder: file names without ``suffix``; none if it is missing."""
    fs, path = _fs(folder)
    if fs.get_file_info(path).type == pafs.FileType.NotFound:
        return spark.createDataFrame([], "key string")
    names = (spark.read.format("binaryFile").option("pathGlobFilter", f"*{suffix}").load(folder)
             .select(F.regexp_extract("path", r"[^/]*$", 0).alias("file_name")))
    return names.select(F.expr(f"left(file_name, length(file_name) - {len(suffix)})").alias("key"))
