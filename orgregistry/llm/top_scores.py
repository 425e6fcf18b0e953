"""Exact search for the rows with the largest inner product, over vectors of integers.

Stored vectors are dealt into shards and queries into blocks, both of bounded size. Every
block meets every shard once, as one matrix product that keeps only the best few rows per
query; these short lists are merged level by level, a bounded number at a time, until one
is left per query. Nothing is estimated, and no task sees more than one tile.
"""

from __future__ import annotations

from collections.abc import Callable
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orgregistry.session import cut_lineage

# Vectors on each side of a tile, queries multiplied at a time, and lists merged at a time.
TILE, STRIP, FAN_IN = 8192, 256, 32

_LONG = np.iinfo(np.int64)
_OWN = _LONG.min  # marks a query's own row


def quantized(vector: Column | str, scale: int) -> Column:
    """``floor(scale * x)`` of every component, for integer search.

    Null for vectors that are null or hold a null or non-finite component.
    """
    parts = F.col(vector) if isinstance(vector, str) else vector
    parts = parts.cast("array<double>")
    finite = F.forall(parts, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(finite, F.transform(parts, lambda x: F.floor(x * F.lit(float(scale)))))


def _matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    lists = vectors.combine_chunks()
    sizes = pc.list_value_length(lists).to_numpy(zero_copy_only=False)
    matrix = np.zeros((len(lists), width), np.int64)
    matrix[np.arange(width) < sizes[:, None]] = lists.flatten().to_numpy()
    return matrix


def _products(queries: np.ndarray, stored: np.ndarray) -> np.ndarray:
    """Exact inner products; those beyond a long are held at its ends."""
    a, b = queries.astype(np.float64), stored.astype(np.float64)
    if a.shape[1] * np.abs(a).max(initial=0) * np.abs(b).max(initial=0) < 2 ** 53:
        return (a @ b.T).astype(np.int64)  # every partial sum is a whole number that a double holds
    whole = queries.astype(object) @ stored.astype(object).T
    return np.clip(whole, _LONG.min + 1, _LONG.max).astype(np.int64)


def _best_of_tile(count: int, width: int, schema: pa.Schema) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def search(block: pa.Table, shard: pa.Table) -> pa.Table:
        """The ``count`` best rows of one shard for every query of one block."""
        if not len(block) or not len(shard):
            return schema.empty_table()
        shard = shard.sort_by("id")  # so that ties fall to the smaller id
        asked, stored = _matrix(block["vector"], width), _matrix(shard["vector"], width)
        own = pc.fill_null(pc.index_in(block["id"], shard["id"]), -1).to_numpy()
        top, rows, columns, scores = min(count + 1, len(shard)), [], [], []
        for at in range(0, len(asked), STRIP):
            strip = _products(asked[at:at + STRIP], stored)
            mine = np.flatnonzero(own[at:at + STRIP] >= 0)
            strip[mine, own[at + mine]] = _OWN
            edge = np.partition(strip, len(shard) - top, axis=1)[:, len(shard) - top]
            row, column = np.nonzero((strip >= edge[:, None]) & (strip != _OWN))
            score = strip[row, column]
            order = np.lexsort((column, -score, row))
            order = order[np.arange(len(row)) - np.searchsorted(row, row) < count]
            rows.append(row[order] + at)
            columns.append(column[order])
            scores.append(score[order])
        ends = np.searchsorted(np.concatenate(rows), np.arange(len(asked) + 1)).astype(np.int32)
        found = pa.StructArray.from_arrays(
            [pa.array(-np.concatenate(scores)), shard["id"].combine_chunks().take(pa.array(np.concatenate(columns)))],
            fields=list(schema.field("best").type.value_type))
        best = pa.ListArray.from_arrays(pa.array(ends), found, type=schema.field("best").type)
        return pa.Table.from_arrays([block["id"], pa.array(np.full(len(asked), shard["shard"][0].as_py(), np.int32)), best],
                                    schema=schema)

    return search


def highest_scores(vectors: DataFrame, queries: Column, count: int = 10, id_column: str = "vec_id",
                   vector_column: str = "vector") -> DataFrame:
    """The ``count`` rows with the largest inner product for every row where ``queries`` holds.

    ``queries`` is a condition on the column ``id``; vectors are lists of whole numbers.
    Columns: query_id, rank from 1, the found row's id under its own name, and score as a
    long. Ties go to the smaller id, a row never finds itself, and with fewer other rows
    all of them are returned. Null ids, null vectors and vectors with a null component take
    no part; a shorter vector counts as ending in zeros; of rows that share an id the one
    with the smallest vector counts.
    """
    spark = vectors.sparkSession
    given = vectors.select(F.col(id_column).alias("id"), F.col(vector_column).cast("array<bigint>").alias("vector"))
    rows = cut_lineage(given.where(F.col("id").isNotNull() & F.forall("vector", lambda x: x.isNotNull()))
                       .groupBy("id").agg(F.min("vector").alias("vector")))
    kind = rows.schema["id"].dataType
    total, asked, width = rows.agg(F.count(F.lit(1)), F.count_if(queries), F.max(F.size("vector"))).first()
    if not asked:
        return spark.createDataFrame([], f"query_id {kind.simpleString()}, rank int, `{id_column}` {kind.simpleString()}, score long")
    shards, blocks = ceil(total / TILE), ceil(asked / TILE)

    def dealt(side: DataFrame, own: str, parts: int, other: str, others: int) -> DataFrame:
        """Rows with their part of this side, once for every part of the other side.

        Both sides come from one table, so each needs column aliases of its own.
        """
        return side.select(F.pmod(F.xxhash64("id"), F.lit(parts)).cast("int").alias(own),
                           F.explode(F.sequence(F.lit(0), F.lit(others - 1))).alias(other),
                           F.col("id").alias("id"), F.col("vector").alias("vector"))

    id_type = pa.schema(rows.select("id").limit(0).toArrow().schema).field("id").type
    schema = pa.schema([("query", id_type), ("shard", pa.int32()),
                        ("best", pa.list_(pa.struct([("minus", pa.int64()), ("id", id_type)])))])
    lists = (dealt(rows.where(queries), "block", blocks, "shard", shards).groupBy("block", "shard")
             .cogroup(dealt(rows, "shard", shards, "block", blocks).groupBy("block", "shard"))
             .applyInArrow(_best_of_tile(count, width, schema),
                           f"query {kind.simpleString()}, shard int, best array<struct<minus:bigint,id:{kind.simpleString()}>>"))
    while shards > 1:
        shards = ceil(shards / FAN_IN)
        merged = F.slice(F.array_sort(F.flatten(F.collect_list("best"))), 1, count)
        lists = lists.groupBy("query", F.floor(F.col("shard") / FAN_IN).cast("int").alias("shard")).agg(merged.alias("best"))
    return lists.select(F.col("query").alias("query_id"), F.posexplode("best").alias("rank", "f")).select(
        "query_id", (F.col("rank") + 1).alias("rank"), F.col("f.id").alias(id_column), (-F.col("f.minus")).alias("score"))
