"""Prefix sums within groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SPLIT_BITS = 12


def running_starts(rows: DataFrame, group: str, key: str, amount: str, start: str) -> DataFrame:
    """Add ``start``: the sum of ``amount`` over the group's rows with a smaller ``key``.

    ``key`` is a 64-bit hash, so its leading bits cut every group into 4096 ranges of about
    equal row counts. Sums per range give each range its offset, and only the rows of one range
    are sorted together: no task sees a whole group. ``group`` must not be null. Rows with equal
    keys follow one another in order of ``amount``.
    """
    ranged = rows.withColumn("_range", F.shiftrightunsigned(F.col(key), 64 - SPLIT_BITS))
    before = Window.partitionBy(group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        ranged.groupBy(group, "_range")
        .agg(F.sum(amount).alias("_sum"))
        .select(group, "_range", F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_offset"))
    )
    inside = Window.partitionBy(group, "_range").orderBy(key, amount).rowsBetween(Window.unboundedPreceding, -1)
    return (
        ranged.join(offsets, [group, "_range"])
        .withColumn(start, F.col("_offset") + F.coalesce(F.sum(amount).over(inside), F.lit(0)))
        .drop("_range", "_offset")
    )
