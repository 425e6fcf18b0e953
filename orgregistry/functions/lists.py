"""Array expressions for lists that may be null, hold empties or repeat values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def or_empty(arr: Column) -> Column:
    """A null array as an empty one."""
    return F.coalesce(arr, F.array())


def clean_list(arr: Column) -> Column:
    """Drop null and empty strings and repeats after the first occurrence, order kept.

    ``array_distinct`` keeps the first occurrence of each value in order.
    """
    return F.array_distinct(F.filter(or_empty(arr), lambda v: F.coalesce(v != "", F.lit(False))))


def variant_as_list(value: Column) -> Column:
    """A VARIANT that is a string or a list of strings, as ``array<string>``.

    Null and JSON null give an empty array; a string gives a one-element array.
    """
    kind = F.schema_of_variant(value)
    return (F.when(value.isNull(), F.array().cast("array<string>"))
            .when(kind == "STRING", F.array(F.variant_get(value, "$", "string")))
            .when(kind.startswith("ARRAY"), F.try_variant_get(value, "$", "array<string>"))
            .otherwise(F.array().cast("array<string>")))


def join_list(arr: Column) -> Column:
    """Join a list with ``"; "``; a null list gives the empty string."""
    return F.coalesce(F.array_join(arr, "; "), F.lit(""))


def first_where(arr: Column, pred) -> Column:
    """The first element satisfying ``pred``, or null."""
    return F.get(F.filter(or_empty(arr), lambda x: F.coalesce(pred(x), F.lit(False))), 0)
