"""Reports over the incremental jobs' state log and the loads it governs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelake.operators import marks as mk
from pricelake.plans import bars, jobs
from pricelake.sources import tables as src
from pricelake.sources import zones


def current_marks(spark: SparkSession, tables: str) -> DataFrame:
    """The current mark of each symbol and stage; blank or corrupt latest writes mean no mark."""
    return mk.current_marks(src.watermarks(spark, tables))


def pending_batches(spark: SparkSession, tables: str) -> DataFrame:
    """Accepted files loaded on a UTC day strictly after their symbol's clean mark (or all of a
    symbol without one), with ``ingestion_date``, ``mark`` and ``lines``."""
    acc = bars.accepted_batches(spark, tables).withColumn("ingestion_date", F.to_date("ingestion_timestamp"))
    return mk.after_mark(acc, current_marks(spark, tables), "ingestion_date", "clean")


def pending_loads(spark: SparkSession, tables: str) -> DataFrame:
    """Accepted files the next incremental clean run would process."""
    return pending_batches(spark, tables).select("batch_id", "symbol", "ingestion_date", "mark", "lines")


def mark_upsert(spark: SparkSession, tables: str, warehouse: str | None = None) -> DataFrame:
    """One clean run against the delivered marks; returns the complete state it published after its data."""
    wh = zones.open_warehouse(spark, warehouse)
    log = src.watermarks(spark, tables)
    old = jobs.current_state(spark, wh, log)
    jobs.clean(spark, wh, jobs.accepted_raw(spark, tables), log)
    before = old.select("symbol", "stage", F.col("written_at").alias("_then"), F.lit(True).alias("_old"))
    return jobs.current_state(spark, wh, log).join(before, ["symbol", "stage"], "left").select(
        "symbol", "stage", "mark_date", (F.col("_old").isNull() | ~F.col("written_at").eqNullSafe(F.col("_then"))).alias("changed"))


def late_bars(spark: SparkSession, tables: str) -> DataFrame:
    """Accepted bars loaded after their symbol's indicator mark had passed their date."""
    m = mk.stage_marks(current_marks(spark, tables), "indicators").where(F.col("mark_date").isNotNull())
    lines = bars.accepted_typed_lines(spark, tables).where(F.col("bar_ts").isNotNull())
    j = lines.join(m, "symbol")
    return j.where(
        (F.to_date("bar_ts") <= F.col("mark_date")) & (F.col("ingestion_timestamp") > F.col("written_at"))
    ).select("batch_id", "line_no", "symbol", "bar_ts", "mark_date", "ingestion_timestamp")


def watermark_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Each symbol's stored marks against its data: missing, behind, ahead or current, and
    whether a mark ever moved backwards."""
    acc = bars.accepted_batches(spark, tables)
    clean_data = acc.groupBy("symbol").agg(F.max(F.to_date("ingestion_timestamp")).alias("data_date")) \
        .withColumn("stage", F.lit("clean"))
    lines = bars.accepted_typed_lines(spark, tables)
    ind_data = lines.groupBy("symbol").agg(F.max(F.to_date("bar_ts")).alias("data_date")) \
        .withColumn("stage", F.lit("indicators"))
    data = clean_data.unionByName(ind_data)
    log = src.watermarks(spark, tables).where(F.col("stage").isin(mk.STAGES))
    marks = mk.current_marks(log).select("symbol", "stage", "mark_date")
    back = mk.rolled_back(log)
    j = data.join(marks, ["symbol", "stage"], "full_outer").join(back, ["symbol", "stage"], "left")
    m, d = F.col("mark_date"), F.col("data_date")
    status = (F.when(m.isNull(), "missing")
              .when(d.isNull() | (m > d), "ahead")
              .when(m < d, "behind")
              .otherwise("current"))
    return j.select("symbol", "stage", "mark_date", "data_date", status.alias("status"),
                    F.coalesce("rolled_back", F.lit(False)).alias("rolled_back"))


# DuckDB statements of what the reports above return, over the delivered tables.
CURRENT_MARKS_SQL = bars.BAR_PIPELINE_CTES_SQL + """
SELECT symbol, stage, mark_date, written_at, writes FROM marks
"""

PENDING_LOADS_SQL = bars.BAR_PIPELINE_CTES_SQL + """
SELECT a.batch_id, a.symbol, CAST(a.ingestion_timestamp AS DATE) AS ingestion_date, m.mark_date AS mark,
  CAST(a.lines AS BIGINT) AS lines
FROM accepted a LEFT JOIN (SELECT * FROM marks WHERE stage = 'clean') m ON m.symbol = a.symbol
WHERE m.mark_date IS NULL OR CAST(a.ingestion_timestamp AS DATE) > m.mark_date
"""

MARK_UPSERT_SQL = bars.BAR_PIPELINE_CTES_SQL + """,
pending AS (
  SELECT a.batch_id, a.symbol, CAST(a.ingestion_timestamp AS DATE) AS d
  FROM accepted a LEFT JOIN (SELECT * FROM marks WHERE stage = 'clean') m ON m.symbol = a.symbol
  WHERE m.mark_date IS NULL OR CAST(a.ingestion_timestamp AS DATE) > m.mark_date
),
new_marks AS (
  SELECT symbol, max(d) AS new_mark FROM pending
  WHERE symbol IN (SELECT p.symbol FROM pending p JOIN typed t USING (batch_id) WHERE t.bar_ts IS NOT NULL)
  GROUP BY symbol
)
SELECT coalesce(o.symbol, n.symbol) AS symbol, coalesce(o.stage, 'clean') AS stage,
  CASE WHEN coalesce(o.stage, 'clean') = 'clean' AND n.new_mark IS NOT NULL THEN n.new_mark ELSE o.mark_date END AS mark_date,
  coalesce(o.stage, 'clean') = 'clean' AND n.new_mark IS NOT NULL AS changed
FROM (SELECT symbol, stage, mark_date FROM marks) o
FULL OUTER JOIN new_marks n ON n.symbol = o.symbol AND o.stage = 'clean'
WHERE NOT (o.symbol IS NULL AND n.symbol IN (SELECT symbol FROM marks WHERE stage = 'clean'))
"""

LATE_BARS_SQL = bars.BAR_PIPELINE_CTES_SQL + """
SELECT l.batch_id, l.line_no, l.symbol, l.bar_ts, m.mark_date, l.ingestion_timestamp
FROM accepted_lines l JOIN marks m ON m.symbol = l.symbol AND m.stage = 'indicators'
WHERE m.mark_date IS NOT NULL AND l.bar_ts IS NOT NULL AND CAST(l.bar_ts AS DATE) <= m.mark_date
  AND l.ingestion_timestamp > m.written_at
"""

# Concurrent clean runs leave the state of one run, and its bars.
CONCURRENT_CLEAN_JOBS_SQL = f"""
SELECT m.symbol, m.stage, m.mark_date, coalesce(c.bars, 0) AS bars
FROM ({MARK_UPSERT_SQL}) m LEFT JOIN (SELECT symbol, count(*) AS bars FROM ({jobs.CLEAN_JOB_SQL}) GROUP BY symbol) c USING (symbol)
"""
