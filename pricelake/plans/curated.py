"""Reports over curated bars (every accepted load, latest load winning per bar)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricelake.operators.indicators import add_indicators, add_moving_average
from pricelake.plans import bars
from pricelake.session import materialize

# A Monday, from which weekdays are counted.
_MONDAY = "1970-01-05"


def weekdays_before(d: Column) -> Column:
    """Monday-to-Friday dates from a fixed Monday up to, not including, ``d`` (negative before it)."""
    n = F.datediff(d, F.lit(_MONDAY).cast("date"))
    return F.floor(n / 7) * 5 + F.least(F.pmod(n, F.lit(7)), F.lit(5))


def bar_gaps(spark: SparkSession, tables: str, max_gap: int = 5) -> DataFrame:
    """Gaps between consecutive bar dates of a symbol spanning more than ``max_gap`` weekdays.

    The window runs over distinct dates, so a symbol's task is bounded by its calendar span
    however many intraday bars it has.
    """
    dates = bars.curated_bars(spark, tables).select("symbol", "date").distinct()
    w = Window.partitionBy("symbol").orderBy("date")
    pairs = dates.select("symbol", F.col("date").alias("gap_start"), F.lead("date").over(w).alias("gap_end"))
    gap = (weekdays_before(F.col("gap_end")) - weekdays_before(F.date_add("gap_start", 1))).cast("int")
    return (
        pairs.where(F.col("gap_end").isNotNull())
        .withColumn("gap_weekdays", gap)
        .where(F.col("gap_weekdays") > max_gap)
    )


def stale_symbols(spark: SparkSession, tables: str, max_lag_days: int = 10) -> DataFrame:
    """Symbols whose latest bar date lags the newest bar of any symbol by more than ``max_lag_days``."""
    last = bars.curated_bars(spark, tables).groupBy("symbol").agg(F.max("date").alias("last_date"))
    newest = last.select(F.max("last_date")).scalar()
    behind = F.datediff(newest, F.col("last_date"))
    return last.withColumn("days_behind", behind.cast("int")).where(F.col("days_behind") > max_lag_days)


def symbol_coverage(spark: SparkSession, tables: str) -> DataFrame:
    """Per symbol: first and last bar, bars, distinct dates, intraday flag and NULL closes."""
    c = bars.curated_bars(spark, tables)
    return c.groupBy("symbol").agg(
        F.min("bar_ts").alias("first_bar_ts"),
        F.max("bar_ts").alias("last_bar_ts"),
        F.count(F.lit(1)).alias("bars"),
        F.count_distinct("date").alias("dates"),
        F.count_if(F.col("close").isNull()).alias("null_closes"),
    ).withColumn("intraday", F.col("bars") > F.col("dates")).select(
        "symbol", "first_bar_ts", "last_bar_ts", "bars", "dates", "intraday", "null_closes"
    )


def small_partitions(spark: SparkSession, tables: str, min_rows: int = 10) -> DataFrame:
    """Rows per (symbol, year, month) partition, flagging those under ``min_rows``."""
    return (
        bars.curated_bars(spark, tables)
        .groupBy("symbol", "year", "month")
        .agg(F.count(F.lit(1)).alias("rows"))
        .withColumn("small", F.col("rows") < min_rows)
    )


def null_fraction(spark: SparkSession, tables: str) -> DataFrame:
    """Share of NULL (or NaN) values in each curated value column per symbol."""
    c = bars.curated_bars(spark, tables)
    doubles = ["open", "high", "low", "close"]
    cols = doubles + ["volume", "adj_close", "memo"]

    def nulls(name: str) -> Column:
        pred = F.col(name).isNull() | F.isnan(name) if name in doubles else F.col(name).isNull()
        return F.count_if(pred).alias(name)

    per = c.groupBy("symbol").agg(F.count(F.lit(1)).alias("rows"), *[nulls(n) for n in cols])
    long = per.unpivot(["symbol", "rows"], cols, "column_name", "nulls")
    return long.select(
        "symbol", "column_name", "rows", F.col("nulls").cast("bigint").alias("nulls"),
        (F.col("nulls") / F.col("rows")).alias("null_fraction"),
    )


def ohlc_range_violations(spark: SparkSession, tables: str) -> DataFrame:
    """Curated bars whose open or close lies outside their high-low range."""
    c = bars.curated_bars(spark, tables).where(
        F.col("open").isNotNull() & F.col("high").isNotNull() & F.col("low").isNotNull() & F.col("close").isNotNull()
    )
    checks = [
        ("open_above_high", F.col("open") > F.col("high")),
        ("open_below_low", F.col("open") < F.col("low")),
        ("close_above_high", F.col("close") > F.col("high")),
        ("close_below_low", F.col("close") < F.col("low")),
    ]
    issue = F.concat_ws(",", *[F.when(pred, F.lit(name)) for name, pred in checks])
    return c.withColumn("issue", issue).where(F.col("issue") != "").select(
        "symbol", "bar_ts", "open", "high", "low", "close", "issue"
    )


def rollup_bars(bars_df: DataFrame, period: Column, name: str) -> DataFrame:
    """OHLCV bars per symbol and ``period``: first open, last close, extreme high/low, summed volume.

    A plain grouped aggregate with map-side partial aggregation, so a symbol with many bars in
    one period is combined per task before the shuffle.
    """
    return bars_df.groupBy("symbol", period.alias(name)).agg(
        F.min_by("open", "bar_ts").alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.max_by("close", "bar_ts").alias("close"),
        F.sum("volume").cast("bigint").alias("volume"),
        F.count(F.lit(1)).alias("bars"),
    )


def intraday_to_daily(spark: SparkSession, tables: str) -> DataFrame:
    """One daily OHLCV bar per symbol and date."""
    return rollup_bars(bars.curated_bars(spark, tables), F.col("date"), "date")


def intraday_to_hourly(spark: SparkSession, tables: str) -> DataFrame:
    """One hourly OHLCV bar per symbol and hour."""
    hour = F.date_trunc("hour", "bar_ts").cast("timestamp_ntz")
    return rollup_bars(bars.curated_bars(spark, tables), hour, "hour_start")


def intraday_indicators(spark: SparkSession, tables: str) -> DataFrame:
    """Return, moving averages and volatility over the hourly bars of symbols that have more than
    one bar on some date."""
    hourly = materialize(intraday_to_hourly(spark, tables))
    dates = F.count_distinct(F.to_date("hour_start"))
    intraday = hourly.groupBy("symbol").agg((F.sum("bars") > dates).alias("intraday")).where("intraday")
    chosen = hourly.select("symbol", "hour_start", "close").join(intraday, "symbol", "left_semi")
    return add_indicators(chosen, order=["hour_start"]).select(
        "symbol", "hour_start", "close", F.col("daily_return").alias("hourly_return"),
        "ma_7", "ma_14", "ma_30", "volatility_14",
    )


def daily_top_movers(spark: SparkSession, tables: str, k: int = 10) -> DataFrame:
    """Per date, the ``k`` symbols with the largest rises and the ``k`` with the largest falls."""
    daily = intraday_to_daily(spark, tables)
    w = Window.partitionBy("symbol").orderBy("date")
    prev = F.lag("close").over(w)
    ret = daily.select("symbol", "date", F.when(prev != 0, (F.col("close") - prev) / prev).alias("day_return"))
    ret = ret.where(F.col("day_return").isNotNull())

    def side(name: str, order: Column) -> DataFrame:
        rank = F.row_number().over(Window.partitionBy("date").orderBy(order, F.col("symbol")))
        return ret.withColumn("rank", rank).where(F.col("rank") <= k).select(
            "date", F.lit(name).alias("side"), F.col("rank").cast("int"), "symbol", "day_return"
        )

    return side("gainer", F.col("day_return").desc()).unionByName(side("loser", F.col("day_return").asc()))


def monthly_returns(spark: SparkSession, tables: str) -> DataFrame:
    """Month-end to month-end close return per symbol."""
    c = bars.curated_bars(spark, tables).where(F.col("close").isNotNull())
    months = c.groupBy("symbol", "year", "month").agg(F.max_by("close", "bar_ts").alias("month_close"))
    w = Window.partitionBy("symbol").orderBy("year", "month")
    prev = F.lag("month_close").over(w)
    return months.withColumn("prev_close", prev).withColumn(
        "monthly_return",
        F.when(F.col("prev_close") != 0, F.col("month_close") / F.col("prev_close") - 1),
    )


def daily_active_symbols_approx(spark: SparkSession, tables: str, rsd: float = 0.01) -> DataFrame:
    """Per date: exact bar count and an approximate distinct symbol count (HyperLogLog++)."""
    return bars.curated_bars(spark, tables).groupBy("date").agg(
        F.count(F.lit(1)).alias("bars"),
        F.approx_count_distinct("symbol", rsd).cast("double").alias("symbols_approx"),
    )


def sma_20(spark: SparkSession, tables: str, n: int = 20) -> DataFrame:
    """The ``n``-bar simple moving average of close per symbol."""
    name = f"sma_{n}"
    out = add_moving_average(bars.curated_bars(spark, tables), n, name=name)
    return out.select("symbol", "bar_ts", "close", name)


# DuckDB statements of what the reports above return, over the delivered tables.
BAR_GAPS_SQL = bars.BAR_PIPELINE_CTES_SQL + """,
dates AS (SELECT DISTINCT symbol, date FROM curated),
pairs AS (SELECT symbol, date AS gap_start, lead(date) OVER (PARTITION BY symbol ORDER BY date) AS gap_end FROM dates),
gaps AS (
  SELECT symbol, gap_start, gap_end,
    CAST((SELECT count(*) FROM range(gap_start + INTERVAL 1 DAY, gap_end, INTERVAL 1 DAY) t(d)
          WHERE isodow(d) <= 5) AS INTEGER) AS gap_weekdays
  FROM pairs WHERE gap_end IS NOT NULL
)
SELECT * FROM gaps WHERE gap_weekdays > 5
"""

STALE_SYMBOLS_SQL = bars.BAR_PIPELINE_CTES_SQL + """,
last AS (SELECT symbol, max(date) AS last_date FROM curated GROUP BY 1)
SELECT symbol, last_date, CAST((SELECT max(last_date) FROM last) - last_date AS INTEGER) AS days_behind
FROM last WHERE (SELECT max(last_date) FROM last) - last_date > 10
"""

SYMBOL_COVERAGE_SQL = bars.BAR_PIPELINE_CTES_SQL + """
SELECT symbol, min(bar_ts) AS first_bar_ts, max(bar_ts) AS last_bar_ts, count(*) AS bars,
  count(DISTINCT date) AS dates, count(*) > count(DISTINCT date) AS intraday,
  count(*) FILTER (WHERE close IS NULL) AS null_closes
FROM curated GROUP BY symbol
"""

SMALL_PARTITIONS_SQL = bars.BAR_PIPELINE_CTES_SQL + """
SELECT symbol, year, month, count(*) AS rows, count(*) < 10 AS small FROM curated GROUP BY 1, 2, 3
"""

NULL_FRACTION_SQL = bars.BAR_PIPELINE_CTES_SQL + """,
per AS (
  SELECT symbol, count(*) AS rows,
    count(*) FILTER (WHERE open IS NULL OR isnan(open)) AS open,
    count(*) FILTER (WHERE high IS NULL OR isnan(high)) AS high,
    count(*) FILTER (WHERE low IS NULL OR isnan(low)) AS low,
    count(*) FILTER (WHERE close IS NULL OR isnan(close)) AS close,
    count(*) FILTER (WHERE volume IS NULL) AS volume,
    count(*) FILTER (WHERE adj_close IS NULL) AS adj_close,
    count(*) FILTER (WHERE memo IS NULL) AS memo
  FROM curated GROUP BY symbol
)
SELECT symbol, column_name, rows, CAST(nulls AS BIGINT) AS nulls, nulls / rows AS null_fraction
FROM per UNPIVOT (nulls FOR column_name IN (open, high, low, close, volume, adj_close, memo))
"""

OHLC_RANGE_VIOLATIONS_SQL = bars.BAR_PIPELINE_CTES_SQL + """
SELECT symbol, bar_ts, open, high, low, close,
  concat_ws(',', CASE WHEN open > high THEN 'open_above_high' END, CASE WHEN open < low THEN 'open_below_low' END,
            CASE WHEN close > high THEN 'close_above_high' END, CASE WHEN close < low THEN 'close_below_low' END) AS issue
FROM curated
WHERE open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL AND close IS NOT NULL
  AND (open > high OR open < low OR close > high OR close < low)
"""

INTRADAY_TO_DAILY_SQL = bars.BAR_PIPELINE_CTES_SQL + """
SELECT symbol, date, arg_min_null(open, bar_ts) AS open, max(high) AS high, min(low) AS low,
  arg_max_null(close, bar_ts) AS close, CAST(sum(volume) AS BIGINT) AS volume, count(*) AS bars
FROM curated GROUP BY symbol, date
"""

INTRADAY_TO_HOURLY_SQL = bars.BAR_PIPELINE_CTES_SQL + """
SELECT symbol, date_trunc('hour', bar_ts) AS hour_start, arg_min_null(open, bar_ts) AS open, max(high) AS high,
  min(low) AS low, arg_max_null(close, bar_ts) AS close, CAST(sum(volume) AS BIGINT) AS volume, count(*) AS bars
FROM curated GROUP BY 1, 2
"""

INTRADAY_INDICATORS_SQL = bars.BAR_PIPELINE_CTES_SQL + """,
hourly AS (
  SELECT symbol, date_trunc('hour', bar_ts) AS hour_start, arg_max_null(close, bar_ts) AS close
  FROM curated WHERE symbol IN (SELECT symbol FROM curated GROUP BY symbol HAVING count(*) > count(DISTINCT date))
  GROUP BY 1, 2
),
hourly_returns AS (
  SELECT *, CASE WHEN lag(close) OVER w <> 0 THEN (close - lag(close) OVER w) / lag(close) OVER w END AS hourly_return
  FROM hourly WINDOW w AS (PARTITION BY symbol ORDER BY hour_start)
)
SELECT symbol, hour_start, close, hourly_return,
  avg(close) OVER (w ROWS 6 PRECEDING) AS ma_7, avg(close) OVER (w ROWS 13 PRECEDING) AS ma_14,
  avg(close) OVER (w ROWS 29 PRECEDING) AS ma_30, stddev_samp(hourly_return) OVER (w ROWS 13 PRECEDING) AS volatility_14
FROM hourly_returns WINDOW w AS (PARTITION BY symbol ORDER BY hour_start)
"""

DAILY_TOP_MOVERS_SQL = bars.BAR_PIPELINE_CTES_SQL + """,
daily AS (SELECT symbol, date, arg_max_null(close, bar_ts) AS close FROM curated GROUP BY 1, 2),
ret AS (
  SELECT symbol, date, CASE WHEN lag(close) OVER w <> 0 THEN (close - lag(close) OVER w) / lag(close) OVER w END AS day_return
  FROM daily WINDOW w AS (PARTITION BY symbol ORDER BY date)
),
ranked AS (
  SELECT date, 'gainer' AS side, CAST(row_number() OVER (PARTITION BY date ORDER BY day_return DESC, symbol) AS INTEGER) AS rank,
    symbol, day_return FROM ret WHERE day_return IS NOT NULL
  UNION ALL
  SELECT date, 'loser', CAST(row_number() OVER (PARTITION BY date ORDER BY day_return ASC, symbol) AS INTEGER),
    symbol, day_return FROM ret WHERE day_return IS NOT NULL
)
SELECT * FROM ranked WHERE rank <= 10
"""

MONTHLY_RETURNS_SQL = bars.BAR_PIPELINE_CTES_SQL + """,
m AS (SELECT symbol, year, month, arg_max(close, bar_ts) AS month_close FROM curated WHERE close IS NOT NULL GROUP BY 1, 2, 3)
SELECT symbol, year, month, month_close, lag(month_close) OVER w AS prev_close,
  CASE WHEN lag(month_close) OVER w <> 0 THEN month_close / lag(month_close) OVER w - 1 END AS monthly_return
FROM m WINDOW w AS (PARTITION BY symbol ORDER BY year, month)
"""

SMA_20_SQL = bars.BAR_PIPELINE_CTES_SQL + """
SELECT symbol, bar_ts, close,
  avg(close) OVER (PARTITION BY symbol ORDER BY bar_ts ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS sma_20
FROM curated
"""
