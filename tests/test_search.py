"""Folding rules and the browse-table search against a brute-force evaluation."""

from __future__ import annotations

import re
import unicodedata

from pyspark.sql import functions as F

from orgregistry.functions.text import casefold_text, fold, fold_literal
from orgregistry.operators import ordering, search
from orgregistry.operators.ordering import with_global_position
from orgregistry.plans import browse as browse_jobs
from orgregistry.plans.context import Registry
from orgregistry.session import cut_lineage


# Names, terms and search requests built in these tests are made up for the test.


def _fold_py(text: str) -> str:
    decomposed = unicodedata.normalize("NFKD", text)
    return "".join(c for c in decomposed if not 0x300 <= ord(c) <= 0x36F).lower()


def test_two_folding_modes(spark):
    texts = ["Universität Meißen Łódź ﬁ", "ÄTHER  Zoo", "Søren", "école", ""]
    df = spark.createDataFrame([(t,) for t in texts] + [(None,)], "text string")
    got = {r.text: (r.f, r.c) for r in df.select(
        "text", fold(F.col("text")).alias("f"), casefold_text(F.col("text")).alias("c")).collect()}
    assert got["Universität Meißen Łódź ﬁ"][0] == "universitat meißen łodz fi"
    assert got["Universität Meißen Łódź ﬁ"][1] == "universitat meissen łodz fi"
    assert got["ÄTHER  Zoo"][0] == "ather  zoo"
    assert got["école"][0] == "ecole"
    assert got[None] == (None, None)
    for text in texts:
        assert got[text][0] == _fold_py(text) == fold_literal(text)
        # Folding twice equals folding once.
        assert _fold_py(got[text][0]) == got[text][0]


def _brute_force(browse_rows, requests):
    """Every request checked against every browse row in plain Python."""
    results = set()
    for req in requests:
        q = req.q
        fq = _fold_py(q) if q else None
        statuses = ["active"] if req.statuses is None else list(req.statuses)
        for row in browse_rows:
            if fq is not None and not any(fq in t for t in row.terms):
                continue
            if statuses and row.status not in statuses:
                continue
            if req.types and not set(req.types) & set(row.types or []):
                continue
            if req.city and row.primary_city != req.city:
                continue
            results.add((req.request_id, row.key))
    return results


def test_faceted_search_equals_brute_force(spark, sf001):
    reg = Registry(spark, sf001)
    rows = reg.browse.collect()
    requests = reg.tables.search_requests.collect()
    got = search.faceted_search(reg.browse, reg.tables.search_requests).collect()
    assert {(r.request_id, r.key) for r in got} == _brute_force(rows, requests)
    # Positions run 1..n per request in browse order.
    pos_of = {r.key: r.browse_pos for r in rows}
    by_request = {}
    for r in got:
        by_request.setdefault(r.request_id, []).append((r.pos, pos_of[r.key]))
    for pairs in by_request.values():
        pairs.sort()
        assert [p for p, _ in pairs] == list(range(1, len(pairs) + 1))
        assert [b for _, b in pairs] == sorted(b for _, b in pairs)


def test_name_search_is_literal_and_keeps_sharp_s(spark):
    browse = spark.createDataFrame(
        [("k1", ["universitat meißen", "https://registry.example/k1", "k1"]),
         ("k2", ["100% hochschule", "", "k2"]),
         ("k3", ["a_b", "", "k3"])], "key string, terms array<string>")
    requests = spark.createDataFrame(
        [(1, "MEISSEN"), (2, "Meiß"), (3, "%"), (4, "a_b"), (5, None), (6, "ät me"), (7, "ab")],
        "request_id bigint, q string").select(
        "*", F.lit(None).cast("array<string>").alias("types"), F.lit(None).cast("string").alias("city"),
        F.lit(None).cast("array<string>").alias("statuses"))
    got = {(r.request_id, r.key) for r in search.name_search(browse, requests).collect()}
    assert got == {(2, "k1"), (3, "k2"), (4, "k3"), (5, "k1"), (5, "k2"), (5, "k3"), (6, "k1")}


def test_browse_order_ignores_case_and_accents(spark):
    df = spark.createDataFrame([("k1", "Zoo"), ("k2", "Äther"), ("k3", "apfel"), ("k4", "Bach")],
                               "key string, display_name string")
    from orgregistry.operators.ordering import with_global_position

    ranked = with_global_position(df, search.browse_order_key(), "browse_pos")
    assert [r.display_name for r in ranked.orderBy("browse_pos").collect()] == ["apfel", "Äther", "Bach", "Zoo"]


def test_result_counts_cover_every_request(spark, sf001):
    counts = browse_jobs.result_counts(spark, sf001).collect()
    requests = spark.read.parquet(f"{sf001}/search_requests.parquet").count()
    assert len(counts) == requests
    total = Registry(spark, sf001).browse.count()
    assert all(r.total == total and 0 <= r.matched <= total for r in counts)


def _made_up_search(spark):
    """Three records and requests of which several ask for the same."""
    browse = spark.createDataFrame(
        [("k1", 1, ["museum a", "k1"], "active", ["funder", "archive", "funder"], "Aa"),
         ("k2", 2, ["a museum", "museum", "k2"], "active", ["archive"], ""),
         ("k3", 3, ["s:a", "", "k3"], None, None, "Aa")],
        "key string, browse_pos int, terms array<string>, status string, types array<string>, primary_city string")
    requests = spark.createDataFrame(
        [(1, "Museum", None, None, None), (2, "museum", None, None, None), (3, "museum", [], "", None),
         (4, None, ["archive", "funder", None], None, []), (5, None, ["archive", "funder", None], None, []),
         (6, None, None, "Aa", []), (7, "", None, None, []), (8, "s:a", None, None, []), (9, "zoo", None, None, None)],
        "request_id long, q string, types array<string>, city string, statuses array<string>")
    return browse, requests


FOUND = {1: [1, 2], 2: [1, 2], 3: [1, 2], 4: [1, 2], 5: [1, 2], 6: [1, 3], 7: [1, 2, 3], 8: [3], 9: []}


def _gathers_pairs(df) -> bool:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return re.search(r"Aggregate\(keys?=\[[^\]]*\bkey#", plan) is not None


def test_name_search_gathers_no_pairs(spark):
    found = search.name_search(*_made_up_search(spark))
    by_text = {n: {1: [1, 2], 2: [1, 2], 3: [1, 2], 8: [3], 9: []}.get(n, [1, 2, 3]) for n in FOUND}
    assert sorted(map(tuple, found.collect())) == [(n, f"k{k}") for n, keys in by_text.items() for k in keys]
    assert not _gathers_pairs(found)


def test_result_counts_gather_no_pairs(spark):
    counts = search.result_counts(*_made_up_search(spark))
    assert {r.request_id: (r.matched, r.total) for r in counts.collect()} == {n: (len(keys), 3) for n, keys in FOUND.items()}
    assert not _gathers_pairs(counts)


def test_equal_requests_are_ranked_once(spark, monkeypatch):
    ranked = []

    def watched(df, *args, **kwargs):
        ranked.append(df.count())
        return with_global_position(df, *args, **kwargs)

    monkeypatch.setattr(search, "with_global_position", watched)
    found = search.faceted_search(*_made_up_search(spark)).collect()
    assert sorted(map(tuple, found)) == [(n, f"k{k}", pos) for n, keys in FOUND.items() for pos, k in enumerate(keys, 1)]
    assert ranked == [10]  # of 16 rows in all


def test_more_ranked_rows_take_more_tasks(spark, monkeypatch):
    sorted_rows = []

    def watched(df):
        stored = cut_lineage(df)
        if "_mid" in df.columns:
            by_task = stored.groupBy(F.shiftright("_mid", 33).alias("task")).count()
            sorted_rows.append(by_task.agg(F.max("count")).first()[0])
        return stored

    monkeypatch.setattr(search, "SORTED_ROWS", 100, raising=False)
    monkeypatch.setattr(ordering, "cut_lineage", watched)
    pairs = spark.range(2000).select((F.col("id") % 2).alias("wish"), (F.col("id") * 3).alias("browse_pos"))
    ranked = search.with_group_position(pairs, "wish", "browse_pos")
    assert ranked.where("pos != floor(browse_pos / 6) + 1").isEmpty() and ranked.count() == 2000
    assert len(sorted_rows) == 1 and sorted_rows[0] <= 200
