"""Reports over the indicator table (curated bars plus return, moving averages, volatility)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, WindowSpec
from pyspark.sql import functions as F

from pricelake.operators.curate import closes
from pricelake.operators.sequence import over_series
from pricelake.operators.smoothing import add_rsi_macd
from pricelake.plans import bars
from pricelake.schemas import FEATURES


def indicators_with_position(spark: SparkSession, tables: str) -> DataFrame:
    """Indicator rows keeping each bar's position in its symbol's series (``_seq``)."""
    return bars.indicator_bars(spark, tables, keep_position=True)


def latest_snapshot(spark: SparkSession, tables: str) -> DataFrame:
    """Each symbol's latest bar with its indicators and the symbol's bar count."""
    i = bars.indicator_bars(spark, tables)
    latest = F.max_by(F.struct("bar_ts", "close", "volume", *FEATURES), "bar_ts")
    return i.groupBy("symbol").agg(latest.alias("l"), F.count(F.lit(1)).alias("bars")).select(
        "symbol", "l.bar_ts", "l.close", "l.volume", *[f"l.{f}" for f in FEATURES], "bars"
    )


def ma_crossovers(spark: SparkSession, tables: str, fast: str = "ma_7", slow: str = "ma_30") -> DataFrame:
    """Bars where the fast moving average crosses the slow one, compared with the bar before."""
    def compute(frame: DataFrame, w: WindowSpec) -> DataFrame:
        pf, ps = F.lag(fast).over(w), F.lag(slow).over(w)
        f, s = F.col(fast), F.col(slow)
        direction = (F.when((pf <= ps) & (f > s), F.lit("up"))
                     .when((pf >= ps) & (f < s), F.lit("down")))
        return frame.withColumn("direction", direction)

    out = over_series(indicators_with_position(spark, tables), ["symbol"], ["bar_ts"], compute, 1)
    return out.where(F.col("direction").isNotNull()).select(
        "symbol", "bar_ts", "direction", F.col(fast).alias("ma_7"), F.col(slow).alias("ma_30")
    )


def return_spikes(spark: SparkSession, tables: str, threshold: float = 0.2) -> DataFrame:
    """Bars whose return magnitude exceeds ``threshold``."""
    def compute(frame: DataFrame, w: WindowSpec) -> DataFrame:
        return frame.withColumn("previous_close", F.lag("close").over(w))

    # Previous closes come from the full series; only the spike rows are kept afterwards.
    out = over_series(indicators_with_position(spark, tables), ["symbol"], ["bar_ts"], compute, 1)
    out = out.where(F.abs("daily_return") > threshold)
    return out.select(
        "symbol", "bar_ts", "previous_close", "close", "daily_return",
        F.when(F.col("daily_return") > 0, F.lit("up")).otherwise(F.lit("down")).alias("direction"),
    )


def rsi_macd(spark: SparkSession, tables: str) -> DataFrame:
    """Relative strength index, MACD and its signal line for every curated bar with a close."""
    return bars.by_length(spark, tables, lambda lines, whole: add_rsi_macd(closes(lines, whole), whole=whole))


def indicator_coverage(spark: SparkSession, tables: str, expected: Sequence[str] = tuple(FEATURES)) -> DataFrame:
    """For each expected indicator column: whether it exists and its non-NULL count per symbol."""
    i = bars.indicator_bars(spark, tables)
    present = [c for c in expected if c in i.columns]
    per = i.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.count(F.col(c)).alias(f"_nn{k}") for k, c in enumerate(expected) if c in present],
    )
    entries = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.lit(c in present).alias("present"),
            (F.col(f"_nn{k}") if c in present else F.lit(0)).cast("bigint").alias("non_null"),
        )
        for k, c in enumerate(expected)
    ]
    return per.select("symbol", "rows", F.explode(F.array(*entries)).alias("e")).select(
        "symbol", "e.column_name", "e.present", "rows", "e.non_null"
    )


def return_quantiles_approx(spark: SparkSession, tables: str,
                            quantiles: Sequence[float] = (0.01, 0.05, 0.5, 0.95, 0.99),
                            accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles of each symbol's daily returns (Greenwald-Khanna sketches,
    merged across tasks, rank error about ``n / accuracy``)."""
    r = bars.indicator_bars(spark, tables).where(F.col("daily_return").isNotNull())
    names = [f"q{int(round(q * 100)):02d}" for q in quantiles]
    g = r.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("daily_return", list(quantiles), accuracy).alias("_q"),
    )
    return g.select("symbol", "n", *[F.col("_q")[k].alias(nm) for k, nm in enumerate(names)])


# DuckDB statements of what the reports above return, over the delivered tables.
LATEST_SNAPSHOT_SQL = bars.BAR_PIPELINE_CTES_SQL + """
SELECT symbol, max(bar_ts) AS bar_ts, arg_max_null(close, bar_ts) AS close, arg_max_null(volume, bar_ts) AS volume,
  arg_max_null(daily_return, bar_ts) AS daily_return, arg_max_null(ma_7, bar_ts) AS ma_7,
  arg_max_null(ma_14, bar_ts) AS ma_14, arg_max_null(ma_30, bar_ts) AS ma_30,
  arg_max_null(volatility_14, bar_ts) AS volatility_14, count(*) AS bars
FROM indicators GROUP BY symbol
"""

MA_CROSSOVERS_SQL = bars.BAR_PIPELINE_CTES_SQL + """,
c AS (
  SELECT symbol, bar_ts, ma_7, ma_30, lag(ma_7) OVER w AS p7, lag(ma_30) OVER w AS p30
  FROM indicators WINDOW w AS (PARTITION BY symbol ORDER BY bar_ts)
)
SELECT symbol, bar_ts,
  CASE WHEN p7 <= p30 AND ma_7 > ma_30 THEN 'up' WHEN p7 >= p30 AND ma_7 < ma_30 THEN 'down' END AS direction,
  ma_7, ma_30
FROM c WHERE (p7 <= p30 AND ma_7 > ma_30) OR (p7 >= p30 AND ma_7 < ma_30)
"""

RETURN_SPIKES_SQL = bars.BAR_PIPELINE_CTES_SQL + """,
c AS (SELECT *, lag(close) OVER (PARTITION BY symbol ORDER BY bar_ts) AS previous_close FROM indicators)
SELECT symbol, bar_ts, previous_close, close, daily_return,
  CASE WHEN daily_return > 0 THEN 'up' ELSE 'down' END AS direction
FROM c WHERE abs(daily_return) > 0.2
"""

INDICATOR_COVERAGE_SQL = bars.BAR_PIPELINE_CTES_SQL + """,
per AS (
  SELECT symbol, count(*) AS rows, count(daily_return) AS daily_return, count(ma_7) AS ma_7, count(ma_14) AS ma_14,
    count(ma_30) AS ma_30, count(volatility_14) AS volatility_14
  FROM indicators GROUP BY symbol
)
SELECT symbol, column_name, true AS present, rows, CAST(non_null AS BIGINT) AS non_null
FROM per UNPIVOT (non_null FOR column_name IN (daily_return, ma_7, ma_14, ma_30, volatility_14))
"""
