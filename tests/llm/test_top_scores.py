"""Exact search against brute force, on vectors made up for the test."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from orgregistry.llm import jobs, top_scores

SCHEMA = "vec_id long, vector array<long>, rank string"


def _brute(rows, asked, count):
    known = {}
    for at, vector, _ in rows:
        if at is not None and vector is not None and None not in vector:
            known[at] = min(known.get(at, vector), vector)
    found = []
    for query in filter(asked, known):
        scores = sorted((-sum(x * y for x, y in zip(known[query], v)), at) for at, v in known.items() if at != query)
        found += [(query, rank, at, -minus) for rank, (minus, at) in enumerate(scores[:count], 1)]
    return sorted(found)


def _found(spark, rows, asked, count):
    found = top_scores.highest_scores(spark.createDataFrame(rows, SCHEMA), asked, count)
    assert found.columns == ["query_id", "rank", "vec_id", "score"]
    return sorted(map(tuple, found.collect()))


def test_equals_brute_force_over_many_tiles(spark, monkeypatch):
    monkeypatch.setattr(top_scores, "TILE", 16)
    monkeypatch.setattr(top_scores, "FAN_IN", 3)
    rng = random.Random(4)
    rows = [(i, [rng.randrange(-3, 4) for _ in range(4)], "kept") for i in range(400)]
    rows += [(i, [1, 1, 1, 1], None) for i in range(400, 600)]  # one vector fills a third of the table
    rows += [(3, [0, 0, 0, 0], "again"), (None, [1, 2, 3, 4], None), (900, None, None), (910, [1, None, 2, 3], None),
             (920, [2, 1], None), (930, [], None), (940, [2 ** 31, 2 ** 31, 0, 1], None), (950, [2 ** 31 - 1] * 4, None)]
    assert _found(spark, rows, F.col("id") % 10 == 0, 7) == _brute(rows, lambda at: at % 10 == 0, 7)


def test_few_rows(spark):
    assert _found(spark, [(1, [1], None), (2, [5], None)], F.lit(True), 3) == [(1, 1, 2, 5), (2, 1, 1, 5)]
    assert _found(spark, [(1, [1], None)], F.lit(True), 3) == []
    assert _found(spark, [], F.lit(True), 3) == []
    assert _found(spark, [(1, [2 ** 62], None), (2, [4], None), (3, [-4], None)], F.col("id") == 1, 3) == [
        (1, 1, 2, 2 ** 63 - 1), (1, 2, 3, -(2 ** 63 - 1))]


def test_quantized_embeddings(spark, tmp_path):
    rng = random.Random(5)
    rows = [(i, [rng.uniform(-1, 1) for _ in range(8)]) for i in range(300)]
    rows += [(400, [float("nan")] * 8), (500, [float("inf")] * 8), (600, None), (700, [0.0] * 8), (800, [None] * 8)]
    spark.createDataFrame(rows, "vec_id long, embedding array<double>").write.parquet(f"{tmp_path}/embeddings.parquet")
    whole = [(at, [int(1024 * x // 1) for x in v], None) for at, v in rows if at < 400 or at == 700]
    assert sorted(map(tuple, jobs.best_matches(spark, str(tmp_path)).collect())) == _brute(whole, lambda at: at % 100 == 0, 10)
