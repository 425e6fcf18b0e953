"""Identifier expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def record_key(id_col: Column) -> Column:
    """Last path segment of an id after all trailing slashes are removed.

    ``https://registry.example/K//`` gives ``K``; an id without ``/`` is its own key.
    """
    return F.substring_index(F.regexp_replace(id_col, "/+\\z", ""), "/", -1)
