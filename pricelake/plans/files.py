"""Reports over delivered files: parsing, validation verdicts, loads and their content."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricelake.functions.cells import BAR_CELLS, PARSERS, is_bad, is_missing
from pricelake.operators import validate as val
from pricelake.plans import bars
from pricelake.schemas import CELL_COLUMNS
from pricelake.sources import tables as src


def read_bar_files(spark: SparkSession, tables: str) -> DataFrame:
    """Every delivered line, cells bound by header name and typed, with its file's load time.

    Cells that are present but do not parse are NULL and counted in ``bad_cells``.
    """
    lines = bars.typed_lines(spark, tables)
    loads = src.load_batches(spark, tables).select("batch_id", "ingestion_timestamp")
    return lines.join(loads, "batch_id", "left").select(
        "batch_id", "line_no", "symbol", "bar_ts", "open", "high", "low", "close", "volume",
        "bad_cells", "ingestion_timestamp",
    )


def rejected_batches(spark: SparkSession, tables: str) -> DataFrame:
    """Files that fail validation with the first rule they break and the lines breaking it."""
    return (
        bars.batch_verdicts(spark, tables)
        .where(~F.col("accepted"))
        .select("batch_id", "symbol", "ingestion_timestamp", "rule", "violations")
    )


def batch_validation_report(spark: SparkSession, tables: str) -> DataFrame:
    """Violations of every rule for every file, one row per file and rule."""
    return val.rule_report(bars.batch_verdicts(spark, tables))


def _accepted_loads(spark: SparkSession, tables: str) -> DataFrame:
    return bars.accepted_batches(spark, tables).withColumn(
        "ingestion_date", F.to_date("ingestion_timestamp")
    )


def raw_zone_latest_per_day(spark: SparkSession, tables: str) -> DataFrame:
    """The accepted file that survives per symbol and load day when later loads replace earlier ones."""
    loads = _accepted_loads(spark, tables)
    kept = F.max_by(F.struct("batch_id", "lines"), F.struct("ingestion_timestamp", "batch_id"))
    return (
        loads.groupBy("symbol", "ingestion_date")
        .agg(kept.alias("k"), F.count(F.lit(1)).alias("n"))
        .select("symbol", "ingestion_date", F.col("k.batch_id").alias("batch_id"),
                F.col("k.lines").alias("lines"), (F.col("n") - 1).alias("replaced"))
    )


def daily_load_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Per load day: files delivered, accepted and rejected, accepted lines and symbols."""
    v = bars.batch_verdicts(spark, tables).withColumn("ingestion_date", F.to_date("ingestion_timestamp"))
    return v.groupBy("ingestion_date").agg(
        F.count(F.lit(1)).alias("files"),
        F.count_if(F.col("accepted")).alias("accepted"),
        F.count_if(~F.col("accepted")).alias("rejected"),
        F.coalesce(F.sum(F.when(F.col("accepted"), F.col("lines"))), F.lit(0)).cast("bigint").alias("lines_accepted"),
        F.count_distinct("symbol").alias("symbols"),
    )


def _line_hash(seed: str) -> F.Column:
    """64-bit hash of a line's eight cell texts; NULL and empty text hash differently."""
    parts = [F.struct(F.col(c).isNull(), F.coalesce(F.col(c), F.lit(""))) for c in CELL_COLUMNS]
    return F.xxhash64(F.lit(seed), *parts).cast("decimal(38,0)")


def content_signatures(lines: DataFrame) -> DataFrame:
    """Per batch: an order-independent signature of the multiset of its lines' cell texts.

    Two batches with equal ``(lines, sig_a, sig_b)`` hold the same lines: each signature is a
    sum of independent 64-bit line hashes, so it ignores line order and line numbers and is
    computed with partial aggregation, never gathering a file's lines in one place.
    """
    return lines.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(_line_hash("a")).alias("sig_a"),
        F.sum(_line_hash("b")).alias("sig_b"),
    )


def repeated_files(spark: SparkSession, tables: str) -> DataFrame:
    """Files whose lines exactly repeat an earlier file of the same symbol."""
    sigs = content_signatures(src.bar_lines(spark, tables))
    v = bars.batch_verdicts(spark, tables).select("batch_id", "symbol", "ingestion_timestamp", "accepted")
    b = v.join(sigs, "batch_id")
    same = Window.partitionBy("symbol", "lines", "sig_a", "sig_b")
    first = F.min_by(F.struct("batch_id", "ingestion_timestamp"),
                     F.struct("ingestion_timestamp", "batch_id")).over(same)
    return (
        b.withColumn("_first", first)
        .where(F.col("_first.batch_id") != F.col("batch_id"))
        .select(
            "batch_id",
            F.col("_first.batch_id").alias("first_batch_id"),
            "symbol",
            F.timestamp_diff("SECOND", F.col("_first.ingestion_timestamp"), F.col("ingestion_timestamp"))
            .cast("bigint").alias("seconds_apart"),
            "accepted",
        )
    )


def symbol_variants(spark: SparkSession, tables: str) -> DataFrame:
    """Symbols delivered under spellings that differ only by case or surrounding spaces."""
    lines_per_batch = src.bar_lines(spark, tables).groupBy("batch_id").agg(F.count(F.lit(1)).alias("n"))
    b = src.load_batches(spark, tables).select("batch_id", "symbol").join(lines_per_batch, "batch_id", "left")
    per_spelling = b.groupBy(F.upper(F.trim("symbol")).alias("normalised"), F.col("symbol").alias("spelling")).agg(
        F.count(F.lit(1)).alias("files"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("lines"),
    )
    spellings = Window.partitionBy("normalised")
    return (
        per_spelling.withColumn("_k", F.count(F.lit(1)).over(spellings))
        .where(F.col("_k") > 1)
        .select("normalised", "spelling", "files", "lines")
    )


def cell_counts(lines: DataFrame) -> DataFrame:
    """Per batch: missing cells and present-but-unparseable cells among the six bar cells."""
    missing = sum((is_missing(c).cast("int") for c in BAR_CELLS), F.lit(0))
    bad = sum((is_bad(c, PARSERS[c](F.col(c))).cast("int") for c in BAR_CELLS), F.lit(0))
    return lines.groupBy("batch_id").agg(
        F.sum(missing).cast("bigint").alias("missing_cells"),
        F.sum(bad).cast("bigint").alias("bad_cells"),
    )


def source_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Each delivering feed rated by rejected files, missing cells and unparseable cells."""
    v = bars.batch_verdicts(spark, tables).select("batch_id", "source", "accepted", "lines")
    cells = cell_counts(src.bar_lines(spark, tables))
    j = v.join(cells, "batch_id", "left")
    return j.groupBy("source").agg(
        F.count(F.lit(1)).alias("files"),
        F.count_if(~F.col("accepted")).alias("rejected"),
        (F.count_if(~F.col("accepted")) / F.count(F.lit(1))).alias("reject_rate"),
        F.sum("lines").cast("bigint").alias("lines"),
        F.coalesce(F.sum("missing_cells"), F.lit(0)).cast("bigint").alias("missing_cells"),
        F.coalesce(F.sum("bad_cells"), F.lit(0)).cast("bigint").alias("bad_cells"),
    )


def ingestion_health(spark: SparkSession, tables: str) -> DataFrame:
    """Latest accepted load day per symbol, its batches and lines, and all accepted lines."""
    per_day = _accepted_loads(spark, tables).groupBy("symbol", "ingestion_date").agg(
        F.count(F.lit(1)).alias("batches"), F.sum("lines").alias("lines")
    )
    return per_day.groupBy("symbol").agg(
        F.max("ingestion_date").alias("latest_ingestion_date"),
        F.max_by("batches", "ingestion_date").cast("bigint").alias("batches_latest_day"),
        F.max_by("lines", "ingestion_date").cast("bigint").alias("lines_latest_day"),
        F.sum("lines").cast("bigint").alias("total_lines"),
    )


def weekly_row_trend(spark: SparkSession, tables: str) -> DataFrame:
    """Week-over-week change in accepted lines loaded per symbol (weeks start Monday)."""
    weekly = (
        _accepted_loads(spark, tables)
        .withColumn("week_start", F.to_date(F.date_trunc("week", "ingestion_timestamp")))
        .groupBy("symbol", "week_start")
        .agg(F.sum("lines").cast("bigint").alias("lines"))
        .where(F.col("lines") > 0)
    )
    w = Window.partitionBy("symbol").orderBy("week_start")
    prev_week = F.lag("week_start").over(w)
    prev = F.when(prev_week == F.date_sub("week_start", 7), F.lag("lines").over(w))
    return weekly.withColumn("prev_lines", prev).withColumn(
        "change", (F.col("lines") - F.col("prev_lines")) / F.col("prev_lines")
    ).select("symbol", "week_start", "lines", "prev_lines", "change")


def duplicate_rate(spark: SparkSession, tables: str) -> DataFrame:
    """Share of accepted raw lines per symbol repeating another line in every cell."""
    lines = bars.accepted_raw_lines(spark, tables)
    tuples = lines.groupBy("symbol", *CELL_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    return tuples.groupBy("symbol").agg(
        F.sum("n").cast("bigint").alias("rows"),
        (F.sum("n") - F.count(F.lit(1))).cast("bigint").alias("duplicate_rows"),
    ).withColumn("duplicate_rate", F.col("duplicate_rows") / F.col("rows"))


def restated_bars(spark: SparkSession, tables: str) -> DataFrame:
    """Bars delivered more than once by accepted files with differing values."""
    lines = bars.accepted_typed_lines(spark, tables).where(F.col("bar_ts").isNotNull())
    order = F.struct("ingestion_timestamp", "batch_id", "line_no")
    g = lines.groupBy("symbol", "bar_ts").agg(
        F.count_distinct(F.struct("open", "high", "low", "close", "volume")).alias("versions"),
        F.count_distinct("batch_id").alias("loads"),
        F.min_by("close", order).alias("first_close"),
        F.max_by("close", order).alias("final_close"),
    )
    return g.where(F.col("versions") > 1)


# DuckDB statements of what the reports above return, over the delivered tables.
READ_BAR_FILES_SQL = bars.BAR_PIPELINE_CTES_SQL + """
SELECT t.batch_id, t.line_no, t.symbol, t.bar_ts, t.open, t.high, t.low, t.close, t.volume, t.bad_cells,
  b.ingestion_timestamp
FROM typed_bad t LEFT JOIN load_batches b USING (batch_id)
"""

REJECTED_BATCHES_SQL = bars.BAR_PIPELINE_CTES_SQL + """
SELECT batch_id, symbol, ingestion_timestamp, rule,
  CAST(CASE rule WHEN 'negative_open' THEN negative_open WHEN 'negative_close' THEN negative_close
       WHEN 'high_below_low' THEN high_below_low WHEN 'negative_volume' THEN negative_volume ELSE 0 END AS BIGINT)
    AS violations
FROM verdicts WHERE rule IS NOT NULL
"""

BATCH_VALIDATION_REPORT_SQL = bars.BAR_PIPELINE_CTES_SQL + """
SELECT batch_id, rule, CAST(violations AS BIGINT) AS violations, violations = 0 AS passed
FROM counted UNPIVOT (violations FOR rule IN
  (empty, missing_columns, negative_open, negative_close, high_below_low, negative_volume))
"""

RAW_ZONE_LATEST_PER_DAY_SQL = bars.BAR_PIPELINE_CTES_SQL + """
SELECT symbol, CAST(ingestion_timestamp AS DATE) AS ingestion_date,
  arg_max(batch_id, (ingestion_timestamp, batch_id)) AS batch_id,
  arg_max(lines, (ingestion_timestamp, batch_id)) AS lines,
  count(*) - 1 AS replaced
FROM accepted GROUP BY 1, 2
"""

DAILY_LOAD_SUMMARY_SQL = bars.BAR_PIPELINE_CTES_SQL + """
SELECT CAST(ingestion_timestamp AS DATE) AS ingestion_date, count(*) AS files,
  count(*) FILTER (WHERE rule IS NULL) AS accepted, count(*) FILTER (WHERE rule IS NOT NULL) AS rejected,
  coalesce(sum(lines) FILTER (WHERE rule IS NULL), 0) AS lines_accepted, count(DISTINCT symbol) AS symbols
FROM verdicts GROUP BY 1
"""

REPEATED_FILES_SQL = bars.BAR_PIPELINE_CTES_SQL + """,
content AS (
  SELECT batch_id, list_sort(list(struct_pack(date, open, high, low, close, volume, adj_close, memo))) AS c
  FROM bar_lines GROUP BY batch_id
),
b AS (
  SELECT v.batch_id, v.symbol, v.ingestion_timestamp, v.rule IS NULL AS accepted, c.c
  FROM verdicts v JOIN content c USING (batch_id)
),
firsts AS (
  SELECT *, first_value(batch_id) OVER w AS first_batch_id, first_value(ingestion_timestamp) OVER w AS first_ts
  FROM b WINDOW w AS (PARTITION BY symbol, c ORDER BY ingestion_timestamp, batch_id)
)
SELECT batch_id, first_batch_id, symbol,
  CAST(date_diff('second', first_ts, ingestion_timestamp) AS BIGINT) AS seconds_apart, accepted
FROM firsts WHERE batch_id <> first_batch_id
"""

SYMBOL_VARIANTS_SQL = """
WITH per AS (
  SELECT upper(trim(b.symbol)) AS normalised, b.symbol AS spelling, count(*) AS files,
    coalesce(sum(n), 0) AS lines
  FROM load_batches b LEFT JOIN (SELECT batch_id, count(*) AS n FROM bar_lines GROUP BY 1) l USING (batch_id)
  GROUP BY 1, 2
)
SELECT normalised, spelling, files, CAST(lines AS BIGINT) AS lines FROM per
WHERE normalised IN (SELECT normalised FROM per GROUP BY 1 HAVING count(*) > 1)
"""

SOURCE_QUALITY_SQL = bars.BAR_PIPELINE_CTES_SQL + """,
cells AS (
  SELECT batch_id,
    sum(CAST((date_text IS NULL OR trim(date_text) IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'null')) AS INTEGER)
      + CAST((open_text IS NULL OR trim(open_text) IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'null')) AS INTEGER)
      + CAST((high_text IS NULL OR trim(high_text) IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'null')) AS INTEGER)
      + CAST((low_text IS NULL OR trim(low_text) IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'null')) AS INTEGER)
      + CAST((close_text IS NULL OR trim(close_text) IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'null')) AS INTEGER)
      + CAST((volume_text IS NULL OR trim(volume_text) IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'null')) AS INTEGER))
      AS missing_cells,
    sum(bad_cells) AS bad_cells
  FROM typed_bad GROUP BY 1
)
SELECT source, count(*) AS files, count(*) FILTER (WHERE rule IS NOT NULL) AS rejected,
  count(*) FILTER (WHERE rule IS NOT NULL) / count(*) AS reject_rate, CAST(sum(lines) AS BIGINT) AS lines,
  CAST(coalesce(sum(missing_cells), 0) AS BIGINT) AS missing_cells,
  CAST(coalesce(sum(bad_cells), 0) AS BIGINT) AS bad_cells
FROM verdicts LEFT JOIN cells USING (batch_id) GROUP BY source
"""

INGESTION_HEALTH_SQL = bars.BAR_PIPELINE_CTES_SQL + """,
per_day AS (
  SELECT symbol, CAST(ingestion_timestamp AS DATE) AS d, count(*) AS batches, sum(lines) AS lines
  FROM accepted GROUP BY 1, 2
)
SELECT symbol, max(d) AS latest_ingestion_date, CAST(arg_max(batches, d) AS BIGINT) AS batches_latest_day,
  CAST(arg_max(lines, d) AS BIGINT) AS lines_latest_day, CAST(sum(lines) AS BIGINT) AS total_lines
FROM per_day GROUP BY symbol
"""

WEEKLY_ROW_TREND_SQL = bars.BAR_PIPELINE_CTES_SQL + """,
weekly AS (
  SELECT symbol, CAST(date_trunc('week', ingestion_timestamp) AS DATE) AS week_start, CAST(sum(lines) AS BIGINT) AS lines
  FROM accepted GROUP BY 1, 2
)
SELECT w.symbol, w.week_start, w.lines, p.lines AS prev_lines, (w.lines - p.lines) / p.lines AS change
FROM weekly w LEFT JOIN weekly p ON p.symbol = w.symbol AND p.week_start = w.week_start - INTERVAL 7 DAY
"""

DUPLICATE_RATE_SQL = bars.BAR_PIPELINE_CTES_SQL + """,
raw AS (SELECT l.* FROM bar_lines l JOIN accepted a USING (batch_id)),
tuples AS (SELECT symbol, count(*) AS n FROM raw GROUP BY symbol, date, open, high, low, close, volume, adj_close, memo)
SELECT symbol, CAST(sum(n) AS BIGINT) AS rows, CAST(sum(n) - count(*) AS BIGINT) AS duplicate_rows,
  (sum(n) - count(*)) / sum(n) AS duplicate_rate
FROM tuples GROUP BY symbol
"""

RESTATED_BARS_SQL = bars.BAR_PIPELINE_CTES_SQL + """
SELECT symbol, bar_ts, count(DISTINCT (open, high, low, close, volume)) AS versions,
  count(DISTINCT batch_id) AS loads,
  arg_min_null(close, (ingestion_timestamp, batch_id, line_no)) AS first_close,
  arg_max_null(close, (ingestion_timestamp, batch_id, line_no)) AS final_close
FROM accepted_lines WHERE bar_ts IS NOT NULL GROUP BY 1, 2
HAVING count(DISTINCT (open, high, low, close, volume)) > 1
"""
