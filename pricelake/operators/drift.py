"""Exact distance between distributions, ranked without sorting either in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricelake.session import stage

# A power of two.
PIECES = 256


def _with_piece(rows: DataFrame) -> DataFrame:
    """Add ``piece``: how many of the row's ``PIECES - 1`` ascending ``cuts`` are below its ``value``.

    Found by bisection with plain column arithmetic, which is compiled; a lambda over the cuts is not.
    """
    rows = rows.withColumn("piece", F.lit(0))
    for step in (1 << k for k in reversed(range(PIECES.bit_length() - 1))):
        below = F.get("cuts", F.col("piece") + (step - 1)) < F.col("value")
        rows = rows.withColumn("piece", F.col("piece") + F.when(below, step).otherwise(0))
    return rows


def _counts_up_to(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Add ``upto``: the sum of ``n`` over the key's rows with a value no greater; rows carry their ``piece``.

    Pieces are ranges of values. Their sums, a small table, are accumulated, and rows are sorted only within a piece.
    """
    key = list(key)
    earlier = Window.partitionBy(*key).orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    offsets = rows.groupBy(*key, "piece").agg(F.sum("n").alias("held")).select(
        *key, "piece", F.coalesce(F.sum("held").over(earlier), F.lit(0)).alias("offset"))
    inside = Window.partitionBy(*key, "piece").orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    return rows.join(offsets, [*key, "piece"]).withColumn("upto", F.col("offset") + F.sum("n").over(inside)).drop("offset")


def distribution_distance(live: DataFrame, training: DataFrame) -> DataFrame:
    """(feature, month, live_rows, training_rows, distance): the greatest difference of the two shares
    of values <= x, over all x (the Kolmogorov-Smirnov distance).

    ``live`` has feature, month, value and ``training`` feature, value, without missing values. Between
    two live values only the training share changes, so the difference is greatest at a live value or
    just below one. Equal values are counted first, so one that fills a third of a table is one row.
    These counts are staged, as they are read more than once.
    """
    live = live.groupBy("feature", "month", "value").agg(F.count(F.lit(1)).alias("n"))
    trained = training.groupBy("feature", "value").agg(F.count(F.lit(1)).alias("n"))
    asked = live.select("feature", "value", F.lit(0).cast("long").alias("n")).distinct()
    points = stage(trained.unionByName(asked).groupBy("feature", "value").agg(F.sum("n").alias("n")))
    shares = F.array(*[F.lit(i / PIECES) for i in range(1, PIECES)])
    cuts = points.groupBy("feature").agg(F.percentile_approx("value", shares, 10 * PIECES).alias("cuts"), F.sum("n").alias("training_rows"))
    ranked = _counts_up_to(_with_piece(points.join(cuts, "feature")).drop("cuts"), ["feature"])
    at_training = ranked.select("feature", "value", "piece", "training_rows", F.col("upto").alias("t"), F.col("n").alias("t_n"))
    at = _counts_up_to(live.join(at_training, ["feature", "value"]), ["feature", "month"])
    totals = live.groupBy("feature", "month").agg(F.sum("n").alias("live_rows"))
    gap = F.greatest(
        F.abs(F.col("upto") / F.col("live_rows") - F.col("t") / F.col("training_rows")),
        F.abs((F.col("upto") - F.col("n")) / F.col("live_rows") - (F.col("t") - F.col("t_n")) / F.col("training_rows")),
    )
    return at.join(totals, ["feature", "month"]).groupBy("feature", "month").agg(
        F.first("live_rows").alias("live_rows"), F.first("training_rows").alias("training_rows"), F.max(gap).alias("distance"))
