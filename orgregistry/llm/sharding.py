"""Reproducible shuffled shards from a keyed permutation of global row numbers.

Every row gets a global number that depends only on its content, a Feistel network
permutes those numbers, and the permuted position ``p`` fixes the row's place:
``shard = p % shards`` and ``slot = p div shards``. Shards therefore differ by at most
one row, slots have no gaps, and any position can be computed without reading the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Rows are numbered bucket by bucket; the table of bucket sizes has this many rows.
BUCKETS = 4096
ROUNDS = 4
# Outside points that a walk can meet in a row before it must re-enter the range. Up to
# this many outside points the bound is exact; beyond it the domain has over 64**2
# points of which about one in 64 or fewer lie outside.
WALK_STEPS = 64
# Equal rows are numbered in runs of at most this many.
RUN = 100_000


def _div(a: Column, b: Column | int) -> Column:
    return F.call_function("div", a, b if isinstance(b, Column) else F.lit(b).cast("long"))


def _feistel(x: Column, left: Column, right: Column, seed: int) -> Column:
    """One pass of the network over [0, left * right), a bijection for any seed."""
    def step(state: Column, key: Column) -> Column:
        new_left = F.pmod(state["l"] + F.pmod(F.xxhash64(state["r"], key, F.lit(seed)), left), left)
        new_right = F.pmod(state["r"] + F.pmod(F.xxhash64(new_left, key, F.lit(~seed)), right), right)
        return F.struct(new_left.alias("l"), new_right.alias("r"))

    keys = F.array(*[F.lit(k) for k in range(ROUNDS)])
    start = F.struct(_div(x, right).alias("l"), F.pmod(x, right).alias("r"))
    return F.aggregate(keys, start, step, lambda s: s["l"] * right + s["r"])


def permute_rows(rows: DataFrame, number: str, total: str, seed: int = 0, out: str = "position") -> DataFrame:
    """Add ``out``: the permuted place of row number ``number`` among ``total`` rows.

    The network works on the smallest rectangle of points that holds all numbers; a
    number sent outside the range walks on through the permutation until it is inside.
    """
    n = F.col(total)
    left = F.ceil(F.sqrt(n.cast("double"))).cast("long")
    sized = rows.withColumns({"_left": left}).withColumn("_right", _div(n + F.col("_left") - 1, F.col("_left")))
    once = sized.withColumn("_first", _feistel(F.col(number), F.col("_left"), F.col("_right"), seed))
    outside = F.col("_left") * F.col("_right") - n
    steps = F.sequence(F.lit(0).cast("long"), F.least(outside, F.lit(WALK_STEPS).cast("long")))
    walked = F.aggregate(steps, F.col("_first"), lambda p, _: F.when(p < n, p).otherwise(
        _feistel(p, F.col("_left"), F.col("_right"), seed)))
    inside = once.withColumn("_inside", F.when(F.col("_first") < n, F.col("_first")).otherwise(walked))
    checked = F.when(F.col("_inside") < n, F.col("_inside")).otherwise(
        F.raise_error(F.lit("cycle walk did not return")).cast("long"))
    return inside.withColumn(out, checked).drop("_left", "_right", "_first", "_inside")


def assign_shards(docs: DataFrame, shards: int, id_column: str = "doc_id", text_column: str = "text",
                  seed: int = 0) -> DataFrame:
    """The shard plan of ``docs``: one row per document with its shard and slot.

    Returns the id under its own name, ``size`` (UTF-8 bytes plus 8; 8 for a null text),
    ``text_crc32`` (null for a null text), ``shard`` and ``slot``. Rows that agree in id,
    size and checksum are interchangeable and take neighbouring row numbers; null ids are
    ordinary values. The plan depends on the rows only, never on their partitioning. An
    empty table gives an empty plan; other columns of ``docs`` are not read.
    """
    key = ["_id", "size", "text_crc32"]
    rows = docs.select(F.col(id_column).alias("_id"),
                       (F.coalesce(F.octet_length(text_column), F.lit(0)).cast("long") + 8).alias("size"),
                       F.crc32(F.col(text_column).cast("binary")).alias("text_crc32"))
    bucketed = rows.withColumn("_bucket", F.pmod(F.xxhash64(*key), F.lit(BUCKETS)).cast("int"))
    distinct = bucketed.groupBy("_bucket", *key).agg(F.count(F.lit(1)).alias("_copies"))

    sizes = distinct.groupBy("_bucket").agg(F.sum("_copies").alias("_rows"))
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_bucket", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"),
                           F.sum("_rows").over(Window.partitionBy()).alias("_total"))
    within = Window.partitionBy("_bucket").orderBy(*key).rowsBetween(Window.unboundedPreceding, -1)
    starts = (distinct.withColumn("_before", F.coalesce(F.sum("_copies").over(within), F.lit(0)))
              .join(F.broadcast(offsets), "_bucket", "left")
              .withColumn("_start", F.col("_offset") + F.col("_before")))
    zero = F.lit(0).cast("long")
    runs = starts.withColumn("_run", F.explode(F.sequence(zero, _div(F.col("_copies") - 1, RUN))))
    run_start = F.col("_run") * RUN
    run_end = F.least(run_start + RUN, F.col("_copies")) - 1
    numbered = (runs.withColumn("_copy", F.explode(F.sequence(run_start, run_end)))
                .withColumn("_number", F.col("_start") + F.col("_copy")))
    placed = permute_rows(numbered, "_number", "_total", seed)
    return placed.select(F.col("_id").alias(id_column), "size", "text_crc32",
                         F.pmod("position", F.lit(shards).cast("long")).cast("int").alias("shard"),
                         _div(F.col("position"), shards).alias("slot"))
