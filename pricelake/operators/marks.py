"""Marks of the incremental jobs: resolution from the append-only log and upserts.

A mark is a stored high-water date per symbol and stage (``clean``: last processed load
date; ``indicators``: last processed bar date).  The state log only grows; the current mark
of a pair is its latest write, and a blank or corrupt latest write means "no mark".
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricelake.functions.cells import parse_bar_ts

STAGES = ["clean", "indicators"]


def parse_mark(mark: Column | str) -> Column:
    """``yyyy-MM-dd`` text naming a real date, else NULL."""
    m = F.col(mark) if isinstance(mark, str) else mark
    return F.when(F.length(F.trim(m)) == 10, F.to_date(parse_bar_ts(m)))


def current_marks(log: DataFrame) -> DataFrame:
    """One row per (symbol, stage): the latest write (ties: largest mark text), parsed.

    Output: ``symbol, stage, mark_date, written_at, writes``.
    """
    latest = F.max_by("mark", F.struct("written_at", "mark"))
    return log.groupBy("symbol", "stage").agg(
        latest.alias("_mark"),
        F.max("written_at").alias("written_at"),
        F.count(F.lit(1)).alias("writes"),
    ).select("symbol", "stage", parse_mark("_mark").alias("mark_date"), "written_at", "writes")


def stage_marks(marks: DataFrame, stage: str) -> DataFrame:
    """``symbol, mark_date, written_at`` of one stage."""
    return marks.where(F.col("stage") == stage).select("symbol", "mark_date", "written_at")


def after_mark(rows: DataFrame, marks: DataFrame, value: str, stage: str) -> DataFrame:
    """Rows whose ``value`` date is strictly after their symbol's mark, or all rows of symbols
    without one; adds ``mark``.  Exact symbol text, so a case variant has its own (usually no) mark."""
    m = stage_marks(marks, stage).select("symbol", F.col("mark_date").alias("mark"))
    j = rows.join(m, "symbol", "left")
    return j.where(F.col("mark").isNull() | (F.col(value) > F.col("mark")))


def up_to_mark(rows: DataFrame, marks: DataFrame, value: str, stage: str) -> DataFrame:
    """The other rows: those whose ``value`` date is not after their symbol's mark; adds ``mark``."""
    m = stage_marks(marks, stage).select("symbol", F.col("mark_date").alias("mark"))
    return rows.join(m, "symbol").where(F.col(value) <= F.col("mark"))


def upsert_marks(old: DataFrame, new: DataFrame, stage: str) -> DataFrame:
    """Complete state after a run of ``stage``: new marks replace that stage's old ones, every
    other row is kept.  ``old``: ``symbol, stage, mark_date``; ``new``: ``symbol, mark_date``.
    Output adds ``changed``."""
    n = new.select("symbol", F.lit(stage).alias("stage"), F.col("mark_date").alias("_new"))
    j = old.select("symbol", "stage", "mark_date").join(n, ["symbol", "stage"], "full_outer")
    return j.select(
        "symbol", "stage",
        F.coalesce("_new", "mark_date").alias("mark_date"),
        F.col("_new").isNotNull().alias("changed"),
    )


def rolled_back(log: DataFrame) -> DataFrame:
    """Per (symbol, stage): whether a valid mark was written after a write with a later valid mark."""
    valid = log.withColumn("_d", parse_mark("mark")).where(F.col("_d").isNotNull())
    per_write = valid.groupBy("symbol", "stage", "written_at").agg(
        F.min("_d").alias("_lo"), F.max("_d").alias("_hi")
    )
    earlier = Window.partitionBy("symbol", "stage").orderBy("written_at").rowsBetween(Window.unboundedPreceding, -1)
    flagged = per_write.withColumn("_back", F.max("_hi").over(earlier) > F.col("_lo"))
    return flagged.groupBy("symbol", "stage").agg(F.bool_or(F.coalesce("_back", F.lit(False))).alias("rolled_back"))
