"""Global positions without a single-task window.

``row_number()`` over an unpartitioned window moves every row into one task. Here
the rows are range-partitioned and sorted in parallel; each row takes a per-task
sequence number from ``monotonically_increasing_id`` (task index in the upper
bits, row number in the lower 33 bits), the result is written to the shared folder
so the numbers are fixed, and a tiny table of per-task counts turns them into dense
positions.
The count table has one row per task, so broadcasting it is bounded by the
number of partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orgregistry.session import cut_lineage

_LOW_BITS = (1 << 33) - 1


def with_global_position(df: DataFrame, order: Sequence[Column], name: str = "pos",
                         cast: str = "int", tasks: int | None = None) -> DataFrame:
    """Add a dense 1-based position of each row in ``order`` (which must be total).

    ``tasks`` sort the rows; by default Spark's settings decide how many.
    """
    ordered = df.repartitionByRange(tasks, *order).sortWithinPartitions(*order) if tasks else df.orderBy(*order)
    tagged = cut_lineage(ordered.withColumn("_mid", F.monotonically_increasing_id()))
    task = F.shiftright(F.col("_mid"), 33)
    counts = tagged.groupBy(task.alias("_task")).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_task", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    local = F.col("_mid").bitwiseAND(F.lit(_LOW_BITS))
    return (tagged.join(F.broadcast(offsets), task == F.col("_task"))
            .withColumn(name, (F.col("_offset") + local + 1).cast(cast))
            .drop("_mid", "_task", "_offset"))
