"""Patches against an independent application of them; the values below are made up for the test."""

from __future__ import annotations

import json
import random
from itertools import combinations

from orgregistry.operators.patches import changes
from orgregistry.sources import dumps


def _apply(value, patch):
    """The value after a JSON Patch, by the standard's rules for add, remove and replace."""
    holder = {"": json.loads(json.dumps(value))}
    for step in patch:
        parts = [p.replace("~1", "/").replace("~0", "~") for p in step["path"].split("/")]
        at = holder
        for part in parts[:-1]:
            at = at[int(part)] if isinstance(at, list) else at[part]
        last = int(parts[-1]) if isinstance(at, list) else parts[-1]
        if step["op"] == "remove":
            del at[last]
        elif step["op"] == "add" and isinstance(at, list):
            assert 0 <= last <= len(at)
            at.insert(last, step["value"])
        else:
            assert step["op"] == "add" or last in at
            at[last] = step["value"]
    return holder[""]


def _most_common(a, b):
    """The longest common subsequence, by trying all choices of the first list."""
    for size in range(min(len(a), len(b)), 0, -1):
        for chosen in combinations(a, size):
            rest = iter(b)
            if all(any(x == y and type(x) is type(y) for y in rest) for x in chosen):
                return size
    return 0


def test_rules():
    assert list(changes({"a": 1, "b": [1.0, True], "c": {"x/y~": None}}, {"c": {"x/y~": None}, "b": [1, True], "a": 1.0})) == []
    assert list(changes({"x/y~": 1, "gone": None}, {"x/y~": True, "new": {}})) == [
        {"op": "replace", "path": "/x~1y~0", "value": True}, {"op": "remove", "path": "/gone"}, {"op": "add", "path": "/new", "value": {}}]
    assert list(changes({"a": [{"b": 1}]}, {"a": [{"b": 2}]})) == [
        {"op": "add", "path": "/a/1", "value": {"b": 2}}, {"op": "remove", "path": "/a/0"}]
    assert list(changes({"a": [1]}, {"a": {}})) == [{"op": "replace", "path": "/a", "value": {}}]


def test_arrays_change_as_little_as_possible():
    rng = random.Random(9)
    for _ in range(400):
        a, b = ([rng.choice([0, 1, 2, True, "x"]) for _ in range(rng.randrange(8))] for _ in range(2))
        steps = list(changes(a, b))
        assert json.dumps(_apply(a, steps)) == json.dumps(b) and len(steps) == len(a) + len(b) - 2 * _most_common(a, b)
