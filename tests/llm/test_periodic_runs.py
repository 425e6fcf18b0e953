"""Periodic runs against a comparison of every period, on texts made up for the test."""

from __future__ import annotations

import hashlib
import random

from orgregistry.llm import jobs
from orgregistry.llm.periodic_runs import find_runs, periodic_runs, without_repeats


def _brute(words, least=12):
    found = {}
    for period in range(1, len(words) // 2 + 1):
        at = 0
        while at + period < len(words):
            end = at
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end + period - at >= max(least, 2 * period):
                found.setdefault((at, end + period), period)
            at = end + 1
    return sorted((start, end - start, period) for (start, end), period in found.items())


def test_equals_brute_force():
    rng = random.Random(7)
    for _ in range(3000):
        size, kinds = rng.choice([0, 1, 11, 12, 40, 90]), rng.choice([1, 2, 3, 9])
        words = [b"%d" % rng.randrange(kinds) for _ in range(size)]
        if size and rng.random() < 0.5:
            start, period = rng.randrange(size), rng.randrange(1, size + 1)
            words[start:] = [words[start + at % period] for at in range(size - start)]
        least = rng.choice([2, 5, 12])
        assert find_runs(words, least) == _brute(words, least)


def test_long_repetitions():
    assert find_runs([b"a"] * 200_000) == [(0, 200_000, 1)]
    assert find_runs([b"%d" % (i % 5000) for i in range(100_000)]) == [(0, 100_000, 5000)]
    few, many = [b"a"], [b"a", b"b"]
    while len(many) < 1000:  # very many nested runs
        few, many = many, many + few
    assert find_runs(many) == _brute(many)


def test_text_columns(spark):
    loop = "to be " * 7 + "\u2003or\xa0not"
    texts = [None, "", " \n", "once only", loop, "x " * 30_000]
    found = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").select(
        periodic_runs("text").alias("f")).select("f.*").collect()
    assert [[tuple(run) for run in r.runs] for r in found] == [[], [], [], [], [(0, 14, 2)], [(0, 30_000, 1)]]
    assert [r.collapsed for r in found] == ["", "", "", "once only", "to be \u2003or\xa0not", "x"]


def test_job_digests(spark):
    said = ["a b c " * 5 + "d " * 15 + "e", "no loop", None]
    rows = {r.doc_id: tuple(r) for r in jobs.collapsed_repetitions(
        spark.createDataFrame(list(enumerate(said)), "doc_id long, text string")).collect()}
    for at, text in enumerate(said):
        words = (text or "").encode().split()
        runs = _brute(words)
        told = "".join(f"{s},{n},{q}\n" for s, n, q in runs)
        start, length, period = min(runs, key=lambda r: (-r[1], r[0], r[2]), default=(None, None, None))
        assert rows[at] == (at, len(runs), start, length, period, length and 1000 * length // period,
                            hashlib.sha256(told.encode()).hexdigest(),
                            hashlib.sha256(b" ".join(without_repeats(words, runs))).hexdigest())
    assert rows[0][2:5] == (0, 15, 3)
