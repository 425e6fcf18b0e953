"""Corpus jobs over the tables of one folder, each a function of (spark, folder).

Results are compact: digests stand for long lists and texts, which the operators return
in full. ``TOKENIZER_DIR`` names the folder of the vocabulary files.
"""

from __future__ import annotations

import hashlib
import os

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orgregistry.llm import (alignment, bpe, chat_format, decontamination, language, line_dedup, near_dedup, nearest,
                             periodic_runs, secret_scan, sharding, token_counts, top_scores)

SHARDS = 24
CONTEXT_TOKENS = 512
NEIGHBOURS = 20
BEST_MATCHES, SCALE = 10, 1024


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def vocabulary_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def piece_model_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def shard_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and slot of every document; shard sizes differ by one row at most."""
    plan = sharding.assign_shards(_table(spark, folder, "documents"), SHARDS)
    return plan.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                       F.lit(None).cast("int").alias("grown_shard"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones.

    Documents in the last quarter (``held_out``) are never learned from, so their labels
    measure the accuracy.
    """
    docs = _table(spark, folder, "documents")
    remainder = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(4))
    held_out = F.coalesce(remainder == 2, F.lit(False))
    network = language.train_language_network(docs.where(~held_out))
    return (docs.select("doc_id", held_out.alias("held_out"), language.language_of("text", network).alias("found"))
            .select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score")))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document stands in the benchmark, and in which items."""
    found = decontamination.contamination(_table(spark, folder, "documents").select("doc_id", "text"),
                                          _table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))


def _read_back(formatted: Column | str, loss: Column | str) -> Column:
    @F.arrow_udf("struct<n_turns:bigint,turns_sha256:string,loss_chars:bigint,loss_sha256:string>")
    def read(texts: pa.Array, spans: pa.Array) -> pa.Array:
        rows = []
        for text, loss_spans in zip(texts.to_pylist(), spans.to_pylist()):
            turns = chat_format.read_turns(text)
            learned = "".join(chat_format.read_loss_texts(text, loss_spans))
            told = "".join(f"{role}\n{said}\n" for role, said in turns)
            rows.append({"n_turns": len(turns), "turns_sha256": hashlib.sha256(told.encode()).hexdigest(),
                         "loss_chars": len(learned), "loss_sha256": hashlib.sha256(learned.encode()).hexdigest()})
        return pa.array(rows, pa.struct([("n_turns", pa.int64()), ("turns_sha256", pa.string()),
                                         ("loss_chars", pa.int64()), ("loss_sha256", pa.string())]))

    return read(formatted, loss)


def formatted_conversations(turns: DataFrame) -> DataFrame:
    """Digests of formatted conversations, read back from the formatted strings."""
    formatted = chat_format.format_conversations(turns)
    return (formatted.select("conv_id", F.length("formatted").cast("long").alias("formatted_chars"),
                             _read_back("formatted", "loss").alias("r"))
            .select("conv_id", "r.n_turns", "r.turns_sha256", "r.loss_chars", "r.loss_sha256", "formatted_chars"))


def leaked_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in every document: counts, and places as ``kind:start:end``."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    ratios = secret_scan.train_character_models(secret_scan.labelled_samples(docs, "text"), "value", "random")
    found = secret_scan.find_secrets(docs, ratios).select("doc_id", "secrets")
    kinds = [form.kind for form in secret_scan.FORMATS]

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(
            ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    counts = [F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}") for kind in kinds]
    base = F.filter("secrets", lambda s: s["kind"] != secret_scan.RANDOM_KIND)
    return found.select("doc_id", *counts, F.sha2(joined(base), 256).alias("base_sha256"),
                        joined(F.col("secrets")).alias("spans"))


def documents_without_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that many sources share."""
    docs = _table(spark, folder, "documents").select("doc_id", "source", "text")
    return line_dedup.remove_boilerplate(docs).select("doc_id", "removed_lines", "text")


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token ids of every document and the text they decode to, as digests."""
    docs = _table(spark, folder, "documents")
    coded = docs.select("doc_id", bpe.bpe_encode(spark, "text", vocabulary_file()).alias("ids"))
    decoded = coded.select("doc_id", "ids", bpe.bpe_decode(spark, "ids", vocabulary_file()).alias("decoded"))
    return decoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near duplicates that every document belongs to."""
    return near_dedup.near_duplicate_classes(_table(spark, folder, "documents"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The nearest embeddings of every twentieth one by inner product."""
    return nearest.nearest_neighbours(_table(spark, folder, "embeddings"), F.col("id") % 20 == 0, NEIGHBOURS)


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds the context length."""
    docs = _table(spark, folder, "documents")
    counted = docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
                          token_counts.token_count(spark, "text", vocabulary_file()).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def best_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The exact best matches of every hundredth embedding, in whole-number arithmetic."""
    vectors = _table(spark, folder, "embeddings").select(
        "vec_id", top_scores.quantized("embedding", SCALE).alias("vector"))
    return top_scores.highest_scores(vectors, F.col("id") % 100 == 0, BEST_MATCHES)


def linked_tokenizers(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two tokenizers match in every document, weighed by the whole corpus."""
    linked = alignment.linked_tokens(_table(spark, folder, "documents"), vocabulary_file(), piece_model_file(),
                                     told=lambda groups: hashlib.sha256(groups.encode()).hexdigest())
    return linked.withColumnRenamed("groups", "groups_sha256")


def collapsed_repetitions(docs: DataFrame) -> DataFrame:
    """The periodic runs of every document, the longest one, and digests of all runs and of
    the text without their repetitions."""
    found = docs.select("doc_id", periodic_runs.periodic_runs("text").alias("f")).select("doc_id", "f.*")
    # The longest run; of equally long ones the first, then the one with the shorter period.
    longest = F.array_min(F.transform("runs", lambda r: F.struct(
        (-r["length"]).alias("minus"), r["start"].alias("start"), r["period"].alias("period"))))
    told = F.array_join(F.transform("runs", lambda r: F.concat(
        F.concat_ws(",", *[r[name].cast("string") for name in ("start", "length", "period")]), F.lit("\n"))), "")
    rows = found.select("doc_id", F.size("runs").cast("long").alias("n_runs"), longest.alias("l"),
                        F.sha2(told, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
    length = -F.col("l.minus")
    return rows.select("doc_id", "n_runs", F.col("l.start").alias("start"), length.alias("length"),
                       F.col("l.period").alias("period"), F.floor(1000 * length / F.col("l.period")).alias("exponent_milli"),
                       "runs_sha256", "collapsed_sha256")
