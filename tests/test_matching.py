"""Inexact matching, ranked search, the state-before join and regional output, against plain Python.

The short texts below are made up for the tests.
"""

from __future__ import annotations

import math
import random
import re
import unicodedata

import pytest
from orgregistry.functions.text import fold_literal
from orgregistry.operators.linkage import link_by_names
from orgregistry.plans.context import Registry


def _edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(before + (x != y), row[j] + 1, row[j - 1] + 1)
    return row[-1]


def _allowed(text):
    return 0 if len(text) <= 2 else 1 if len(text) <= 5 else 2


def _near(a, b):
    return abs(len(a) - len(b)) <= _allowed(a) and _edits(a, b) <= _allowed(a)


def _words(text):
    return re.findall(r"(?:(?!_)\w)+", "".join(c if unicodedata.category(c) in ("Nd", "Lu", "Ll", "Lt", "Lm", "Lo") else " "
                                               for c in fold_literal(text)))


def _made_up(pattern, count=200):
    rng = random.Random(9)
    return sorted({pattern.format("".join(rng.choices("abcdefghijklmnoprstuvwz", k=8))) for _ in range(count)})


@pytest.fixture(scope="module")
def reg(spark, sf001):
    return Registry.shared(spark, sf001)


def test_shared_names_single_out_no_record(spark):
    records = [(f"k{i:03}", [f"name {i}", "institute"]) for i in range(60)] + [("twin1", ["twin", "one"]), ("twin2", ["twin", "two"])]
    entities = [(i, f"name {i}", ["institute"] if i % 2 else []) for i in range(50)]
    entities += [(100, "institute", []), (101, "twin", []), (102, "twin", ["two"]), (103, "nobody", ["no one"]), (104, "", [])]
    found = link_by_names(spark.createDataFrame(entities, "entity long, main string, further array<string>"),
                          spark.createDataFrame(records, "key string, names array<string>"))
    rows = {r.entity: r for r in found.collect()}
    assert len(rows) == len(entities) and all(rows[i].key == f"k{i:03}" for i in range(50))
    assert [rows[i].key for i in range(100, 105)] == [None, None, "twin2", None, None]
    assert rows[100].probability < 0.1 and rows[101].probability <= 0.5 and rows[103].probability is None
