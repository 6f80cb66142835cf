"""Shared stages from delivered files to curated bars and indicators.

``bar_lines`` is scanned twice: once to validate each file as a whole, once to keep the lines
of accepted files.  The load times of accepted files are worked out once and sent to every task, so
that the second scan does not shuffle all lines by file; see ``load_times``.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelake.operators import curate as cur
from pricelake.operators import indicators as ind
from pricelake.operators import sequence as seq
from pricelake.operators import validate as val
from pricelake.schemas import MONTH
from pricelake.session import stage
from pricelake.sources import tables as src


# Up to so many files, their load times (about 40 bytes each) are held by every executor.
BROADCAST_FILES = 4_000_000


def _only(df: DataFrame, symbols: Sequence[str] | None) -> DataFrame:
    return df if symbols is None else df.where(F.col("symbol").isin(list(symbols)))


def typed_lines(spark: SparkSession, tables: str, symbols: Sequence[str] | None = None) -> DataFrame:
    """Every delivered line with its six cells parsed (see :func:`type_lines`)."""
    return cur.type_lines(_only(src.bar_lines(spark, tables), symbols))


def batch_verdicts(spark: SparkSession, tables: str, symbols: Sequence[str] | None = None) -> DataFrame:
    """One row per delivered file: rule counts, first failing ``rule``, ``violations``, ``accepted``."""
    batches = _only(src.load_batches(spark, tables), symbols)
    lines = typed_lines(spark, tables, symbols).select("batch_id", "open", "high", "low", "close", "volume")
    return val.with_verdict(val.batch_rule_counts(batches, lines))


def accepted_batches(spark: SparkSession, tables: str, symbols: Sequence[str] | None = None) -> DataFrame:
    return batch_verdicts(spark, tables, symbols).where(F.col("accepted"))


def load_times(spark: SparkSession, tables: str, symbols: Sequence[str] | None = None) -> DataFrame:
    """``batch_id, ingestion_timestamp`` of the accepted files, staged: later scans don't validate the files again."""
    files = stage(accepted_batches(spark, tables, symbols).select("batch_id", "ingestion_timestamp"))
    return F.broadcast(files) if files.count() <= BROADCAST_FILES else files


def stamp(lines: DataFrame, verdicts: DataFrame, accepted_only: bool = True) -> DataFrame:
    """Attach each line's batch ``ingestion_timestamp`` (and ``accepted``) to it."""
    v = verdicts.select("batch_id", "ingestion_timestamp", "accepted")
    if accepted_only:
        return lines.join(v.where(F.col("accepted")).drop("accepted"), "batch_id")
    return lines.join(v, "batch_id")


def accepted_typed_lines(spark: SparkSession, tables: str, symbols: Sequence[str] | None = None) -> DataFrame:
    """Typed lines of accepted files, with ``ingestion_timestamp``."""
    return typed_lines(spark, tables, symbols).join(load_times(spark, tables, symbols), "batch_id")


def accepted_raw_lines(spark: SparkSession, tables: str, symbols: Sequence[str] | None = None) -> DataFrame:
    """Text lines of accepted files, with ``ingestion_timestamp``."""
    return _only(src.bar_lines(spark, tables), symbols).join(load_times(spark, tables, symbols), "batch_id")


def by_length(spark: SparkSession, tables: str, build: Callable[[DataFrame, bool], DataFrame],
              symbols: Sequence[str] | None = None) -> DataFrame:
    """``build(accepted typed lines, whole)`` for the symbols whose lines fit one task, then for the others."""
    counts = _only(src.bar_lines(spark, tables), symbols).groupBy("symbol").agg(F.count(F.lit(1)).alias("rows"))
    return seq.by_length(accepted_typed_lines(spark, tables, symbols), counts, build)


def curated_bars(spark: SparkSession, tables: str, symbols: Sequence[str] | None = None) -> DataFrame:
    """Curated prices from every accepted load: one typed bar per (symbol, bar_ts), latest wins."""
    return cur.curate(accepted_typed_lines(spark, tables, symbols))


def indicator_bars(spark: SparkSession, tables: str, symbols: Sequence[str] | None = None,
                   keep_position: bool = False) -> DataFrame:
    """Curated bars of every symbol with the five indicators (and ``_seq`` when ``keep_position``)."""
    return ind.add_indicators(curated_bars(spark, tables, symbols), keep_position=keep_position, block=MONTH[1:])


# DuckDB SQL over the delivered tables (registered as views under their table names) that
# states what the stages above compute: parsed lines, per-file verdicts, accepted lines,
# curated bars and indicators.  Query modules append a final SELECT to these CTEs; tests run
# both engines and compare.
BAR_PIPELINE_CTES_SQL = r"""
WITH typed AS (
  SELECT batch_id, line_no, symbol,
    CASE WHEN regexp_full_match(trim(date), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
           THEN try_strptime(trim(date), '%Y-%m-%d')
         WHEN regexp_full_match(trim(date), '[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
           THEN try_strptime(trim(date), '%Y-%m-%d %H:%M:%S') END AS bar_ts,
    CASE WHEN regexp_full_match(trim(open), '-?[0-9]+(\.[0-9]+)?') THEN CAST(trim(open) AS DOUBLE) END AS open,
    CASE WHEN regexp_full_match(trim(high), '-?[0-9]+(\.[0-9]+)?') THEN CAST(trim(high) AS DOUBLE) END AS high,
    CASE WHEN regexp_full_match(trim(low), '-?[0-9]+(\.[0-9]+)?') THEN CAST(trim(low) AS DOUBLE) END AS low,
    CASE WHEN regexp_full_match(trim(close), '-?[0-9]+(\.[0-9]+)?') THEN CAST(trim(close) AS DOUBLE) END AS close,
    CASE WHEN regexp_full_match(trim(volume), '-?[0-9]+(\.[0-9]+)?')
           THEN TRY_CAST(regexp_extract(trim(volume), '^(-?[0-9]+)', 1) AS BIGINT) END AS volume,
    adj_close, memo,
    date AS date_text, open AS open_text, high AS high_text, low AS low_text, close AS close_text,
    volume AS volume_text
  FROM bar_lines
),
typed_bad AS (
  SELECT *,
    CAST(CAST((date_text IS NOT NULL AND trim(date_text) NOT IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'null') AND bar_ts IS NULL) AS INTEGER)
       + CAST((open_text IS NOT NULL AND trim(open_text) NOT IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'null') AND open IS NULL) AS INTEGER)
       + CAST((high_text IS NOT NULL AND trim(high_text) NOT IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'null') AND high IS NULL) AS INTEGER)
       + CAST((low_text IS NOT NULL AND trim(low_text) NOT IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'null') AND low IS NULL) AS INTEGER)
       + CAST((close_text IS NOT NULL AND trim(close_text) NOT IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'null') AND close IS NULL) AS INTEGER)
       + CAST((volume_text IS NOT NULL AND trim(volume_text) NOT IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'null') AND volume IS NULL) AS INTEGER)
       AS INTEGER) AS bad_cells
  FROM typed
),
line_counts AS (
  SELECT batch_id, count(*) AS lines,
    count(*) FILTER (WHERE open < 0) AS negative_open,
    count(*) FILTER (WHERE close < 0) AS negative_close,
    count(*) FILTER (WHERE high < low) AS high_below_low,
    count(*) FILTER (WHERE volume < 0) AS negative_volume
  FROM typed GROUP BY batch_id
),
counted AS (
  SELECT b.*, coalesce(c.lines, 0) AS lines,
    CASE WHEN coalesce(c.lines, 0) = 0 THEN 1 ELSE 0 END AS empty,
    len(list_filter(['date', 'open', 'high', 'low', 'close', 'volume'],
        lambda x: NOT list_contains(list_transform(string_split(b.header, ','), lambda y: trim(y)), x))) AS missing_columns,
    coalesce(c.negative_open, 0) AS negative_open, coalesce(c.negative_close, 0) AS negative_close,
    coalesce(c.high_below_low, 0) AS high_below_low, coalesce(c.negative_volume, 0) AS negative_volume
  FROM load_batches b LEFT JOIN line_counts c USING (batch_id)
),
verdicts AS (
  SELECT *,
    CASE WHEN empty > 0 THEN 'empty' WHEN missing_columns > 0 THEN 'missing_columns'
         WHEN negative_open > 0 THEN 'negative_open' WHEN negative_close > 0 THEN 'negative_close'
         WHEN high_below_low > 0 THEN 'high_below_low' WHEN negative_volume > 0 THEN 'negative_volume' END AS rule
  FROM counted
),
accepted AS (SELECT * FROM verdicts WHERE rule IS NULL),
accepted_lines AS (
  SELECT t.*, a.ingestion_timestamp FROM typed t JOIN accepted a USING (batch_id)
),
curated AS (
  SELECT symbol, bar_ts, CAST(bar_ts AS DATE) AS date, open, high, low, close, volume, adj_close, memo,
    ingestion_timestamp, CAST(ingestion_timestamp AS DATE) AS ingestion_date,
    CAST(year(bar_ts) AS INTEGER) AS year, CAST(month(bar_ts) AS INTEGER) AS month
  FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol, bar_ts
                                 ORDER BY ingestion_timestamp DESC, batch_id DESC, line_no DESC) AS rn
    FROM accepted_lines WHERE bar_ts IS NOT NULL
  ) WHERE rn = 1
),
returns AS (
  SELECT *, CASE WHEN lag(close) OVER w <> 0 THEN (close - lag(close) OVER w) / lag(close) OVER w END AS daily_return
  FROM curated WINDOW w AS (PARTITION BY symbol ORDER BY bar_ts)
),
indicators AS (
  SELECT *,
    avg(close) OVER (PARTITION BY symbol ORDER BY bar_ts ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS ma_7,
    avg(close) OVER (PARTITION BY symbol ORDER BY bar_ts ROWS BETWEEN 13 PRECEDING AND CURRENT ROW) AS ma_14,
    avg(close) OVER (PARTITION BY symbol ORDER BY bar_ts ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) AS ma_30,
    stddev_samp(daily_return) OVER (PARTITION BY symbol ORDER BY bar_ts ROWS BETWEEN 13 PRECEDING AND CURRENT ROW)
      AS volatility_14
  FROM returns
),
labelled AS (
  SELECT symbol, bar_ts, daily_return, ma_7, ma_14, ma_30, volatility_14, close, next_close,
    CASE WHEN next_close IS NOT NULL AND close IS NOT NULL THEN CAST(next_close > close AS INTEGER) END AS label
  FROM (SELECT *, lead(close) OVER (PARTITION BY symbol ORDER BY bar_ts) AS next_close FROM indicators)
),
labelled_rows AS (
  SELECT * FROM labelled
  WHERE label IS NOT NULL AND daily_return IS NOT NULL AND ma_7 IS NOT NULL AND ma_14 IS NOT NULL
    AND ma_30 IS NOT NULL AND volatility_14 IS NOT NULL
),
marks AS (
  SELECT symbol, stage,
    CASE WHEN regexp_full_match(trim(arg_max(mark, (written_at, mark))), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
         THEN CAST(try_strptime(trim(arg_max(mark, (written_at, mark))), '%Y-%m-%d') AS DATE) END AS mark_date,
    max(written_at) AS written_at, count(*) AS writes
  FROM watermarks GROUP BY symbol, stage
)
"""

CURATED_BARS_SQL = BAR_PIPELINE_CTES_SQL + """
SELECT symbol, bar_ts, date, open, high, low, close, volume, adj_close, memo, ingestion_timestamp,
  ingestion_date, year, month FROM curated
"""

INDICATOR_BARS_SQL = BAR_PIPELINE_CTES_SQL + """
SELECT symbol, bar_ts, date, open, high, low, close, volume, adj_close, memo, ingestion_timestamp,
  ingestion_date, year, month, daily_return, ma_7, ma_14, ma_30, volatility_14 FROM indicators
"""
