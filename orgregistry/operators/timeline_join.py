"""Joining each row to the state that was in force just before it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def state_before(rows: DataFrame, states: DataFrame, key: str, value: Column) -> DataFrame:
    """``rows`` with ``state``, the ``value`` of the latest state of their key before their time.

    ``rows`` and ``states`` have the columns key and ``at``; of states at one time the one
    with the highest ``tie`` counts. A state at the very time of a row is not before it. Rows
    without a time or an earlier state get null. Days are searched apart, each with the last
    state of the days before it, so a key with very many states is spread over many tasks.
    """
    day = F.to_date("at")
    held = states.select(key, day.alias("day"), "at", "tie", F.struct(value.alias("value")).alias("state"))
    asked = rows.where("at is not null").select(key, day.alias("day"), "at", F.struct(*rows.columns).alias("row"))
    events = held.unionByName(asked, allowMissingColumns=True)
    # At one time, rows (without a tie) come before states.
    within = Window.partitionBy(key, "day").orderBy("at", F.col("tie").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, 0)
    same_day = events.withColumn("state", F.last("state", ignorenulls=True).over(within)).where("row is not null")

    lasts = events.groupBy(key, "day").agg(F.max_by("state", F.when(F.col("state").isNotNull(), F.struct("at", "tie"))).alias("last"))
    days = Window.partitionBy(key).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    carried = lasts.select(key, "day", F.last("last", ignorenulls=True).over(days).alias("carried"))
    found = same_day.join(carried, [key, "day"]).select("row.*", F.coalesce("state", "carried")["value"].alias("state"))
    return found.unionByName(rows.where("at is null"), allowMissingColumns=True)
