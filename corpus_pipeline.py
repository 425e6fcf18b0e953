"""From raw documents to token ids: five stages, each written before the next one reads it.

Stages keep all columns of the documents table, whatever further ones are called; the last
one adds ``token_ids`` in place of a column of this name.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orgregistry.llm import bpe, decontamination, language, line_dedup, near_dedup
from orgregistry.llm.jobs import vocabulary_file
from orgregistry.session import fresh_dir

# The columns that stages read.
COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
# Words that encoding remembers: few, because workers of earlier stages still hold memory.
WORDS_KEPT = 150_000

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def keeping_columns(stage: Stage) -> Stage:
    """Let further columns pass a stage under names that nothing in it uses."""
    @wraps(stage)
    def apart(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
        passing = {name: f"_passing_{at}" for at, name in enumerate(docs.columns) if name not in COLUMNS}
        done = stage(spark, docs.withColumnsRenamed(passing), folder)
        return done.withColumnsRenamed({hidden: name for name, hidden in passing.items()})

    return apart


@keeping_columns
def identify_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without a language (no letters, or no text); fill in missing labels."""
    network = language.train_language_network(docs)
    found = docs.withColumn("_found", language.language_of("text", network)["lang"])
    known = found.where(F.col("_found") != language.UNDETERMINED) if network.languages else found
    return known.withColumn("lang", F.coalesce("lang", "_found")).select(docs.columns)


@keeping_columns
def drop_boilerplate_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take out the lines that many sources share; ``n_chars`` follows the text."""
    cleaned = line_dedup.remove_boilerplate(docs)
    shorter = F.when(F.col("removed_lines") > 0, F.length("text").cast("long")).otherwise(F.col("n_chars"))
    return cleaned.withColumn("n_chars", shorter).select(docs.columns)


@keeping_columns
def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each class of near duplicates.

    Of rows that share an id, the one with the smallest text stays (then source, language and
    length), and of rows without an id that share a text, one.
    """
    classes = near_dedup.near_duplicate_classes(docs)
    others = classes.where("doc_id != class_id").select("doc_id").distinct()
    nameless = F.when(F.col("doc_id").isNull(), F.xxhash64("text"))
    row = F.struct(*docs.columns)
    first = F.min_by(row, F.struct("text", "source", "lang", "n_chars"))
    return (docs.join(others, "doc_id", "left_anti").groupBy("doc_id", nameless.alias("_nameless"))
            .agg(first.alias("_row")).select("_row.*"))


@keeping_columns
def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    items = spark.read.parquet(f"{folder.rstrip('/')}/benchmark.parquet")
    return decontamination.contamination(docs, items).where("n_hit = 0").select(docs.columns)


def encode_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Add the token ids of each text."""
    return docs.withColumn("token_ids", bpe.bpe_encode(spark, "text", vocabulary_file(), WORDS_KEPT))


STAGES = [
    ("languages", identify_languages),
    ("boilerplate lines", drop_boilerplate_lines),
    ("near duplicates", drop_near_duplicates),
    ("benchmark leaks", drop_benchmark_leaks),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``."""
    docs = spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        written = fresh_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, folder).write.parquet(written)
        docs = spark.read.parquet(written)
    return docs
