"""The difference of two JSON texts as a JSON Patch of add, remove and replace operations."""

from __future__ import annotations

import json
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def _same(value: object) -> str:
    """A text that is equal for equal JSON values, whatever their order and notation."""
    def plain(part: object) -> object:
        if isinstance(part, dict):
            return {key: plain(member) for key, member in part.items()}
        if isinstance(part, list):
            return [plain(element) for element in part]
        return int(part) if isinstance(part, float) and part.is_integer() else part

    return json.dumps(plain(value), sort_keys=True)


def _array_changes(old: list, new: list, path: str) -> Iterator[dict]:
    """The fewest removals and additions of whole elements, from the end to the start, so
    that every operation finds the elements before it untouched."""
    a, b = [list(map(_same, side)) for side in (old, new)]
    start, end = 0, 0
    while start < min(len(a), len(b)) and a[start] == b[start]:
        start += 1
    while end < min(len(a), len(b)) - start and a[-1 - end] == b[-1 - end]:
        end += 1
    i, j = len(a) - end, len(b) - end
    # common[x][y]: the most elements that old[start:start + x] and new[start:start + y] share in order.
    common = [[0] * (j - start + 1)]
    for one in a[start:i]:
        row = [0]
        for y, other in enumerate(b[start:j]):
            row.append(common[-1][y] + 1 if one == other else max(row[-1], common[-1][y + 1]))
        common.append(row)
    while i > start or j > start:
        x, y = i - start, j - start
        if x and y and a[i - 1] == b[j - 1]:
            i, j = i - 1, j - 1
        elif y and (not x or common[x][y - 1] >= common[x - 1][y]):
            j -= 1
            yield {"op": "add", "path": f"{path}/{i}", "value": new[j]}
        else:
            i -= 1
            yield {"op": "remove", "path": f"{path}/{i}"}


def changes(old: object, new: object, path: str = "") -> Iterator[dict]:
    """Operations that turn one JSON value into another; none if they are equal.

    Objects are compared member by member, arrays change by whole elements, and any other
    values that differ are replaced.
    """
    if isinstance(old, dict) and isinstance(new, dict):
        for key in [*old, *(key for key in new if key not in old)]:
            place = f"{path}/{key.replace('~', '~0').replace('/', '~1')}"
            if key not in new:
                yield {"op": "remove", "path": place}
            elif key not in old:
                yield {"op": "add", "path": place, "value": new[key]}
            else:
                yield from changes(old[key], new[key], place)
    elif isinstance(old, list) and isinstance(new, list):
        yield from _array_changes(old, new, path)
    elif _same(old) != _same(new):
        yield {"op": "replace", "path": path, "value": new}


def json_patch(old: Column, new: Column) -> Column:
    """The patch from one JSON text column to another: a struct of patch and operations.

    Null where either text is null. Numbers are compared and written as doubles.
    """
    kind = pa.struct([("patch", pa.string()), ("operations", pa.int32())])

    def compare(befores: pa.Array, afters: pa.Array) -> pa.Array:
        found = []
        for before, after in zip(befores.to_pylist(), afters.to_pylist()):
            steps = None if before is None or after is None else list(changes(json.loads(before), json.loads(after)))
            found.append(None if steps is None else {
                "patch": json.dumps(steps, ensure_ascii=False, separators=(",", ":")), "operations": len(steps)})
        return pa.array(found, kind)

    return F.arrow_udf(compare, "struct<patch:string,operations:int>")(old, new)
