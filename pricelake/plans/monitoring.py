"""Checks of models in use: their answers against later prices, their inputs against the training data,
and backtests that train on earlier years only."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricelake.functions.model import linear_score, sigmoid
from pricelake.operators import curate as cur
from pricelake.operators import features as feat
from pricelake.operators import logistic
from pricelake.operators.drift import distribution_distance
from pricelake.operators.sequence import SEQ, with_position
from pricelake.plans import bars, curated, models
from pricelake.schemas import FEATURES
from pricelake.sources import tables as src


FIT_COLUMNS = ["symbol", "year", "n_train", "intercept", "weights"]
FITS = "symbol string, year int, n_train int, intercept double, weights array<double>"


def next_moves(days: DataFrame, closes: DataFrame) -> DataFrame:
    """For each (symbol, date) of ``days``: ``last``, the latest close dated before it, and ``next``,
    the earliest dated on or after it; NULL if there is none.

    Only distinct dates are put in order, so a symbol never has more rows than days.
    """
    both = days.select("symbol", "date").distinct().withColumn("asked", F.lit(True)).join(
        closes.where(F.col("close").isNotNull()).select("symbol", "date", "close"), ["symbol", "date"], "full_outer")
    # Both frames grow by one row at a time; one that shrinks would be summed up anew for every row.
    by_day, back = Window.partitionBy("symbol").orderBy("date"), Window.partitionBy("symbol").orderBy(F.desc("date"))
    return both.select(
        "symbol", "date", "asked",
        F.last("close", ignorenulls=True).over(by_day.rowsBetween(Window.unboundedPreceding, -1)).alias("last"),
        F.last("close", ignorenulls=True).over(back.rowsBetween(Window.unboundedPreceding, 0)).alias("next"),
    ).where("asked").drop("asked")


def live_accuracy(spark: SparkSession, tables: str) -> DataFrame:
    """Per model version and month of the request: how many answers the price has since confirmed."""
    requests = models.first_requests(src.score_requests(spark, tables))
    answers = models.score_requests(requests, src.models(spark, tables)).where(F.col("status") == "ok")
    asked = answers.select("request_id", "model_version", "prediction").join(
        requests.where(F.col("symbol").isNotNull()).select("request_id", "symbol", F.to_date("sent_at").alias("date")), "request_id")
    moves = next_moves(asked, curated.intraday_to_daily(spark, tables))
    judged = F.col("last").isNotNull() & F.col("next").isNotNull()
    right = (F.col("next") > F.col("last")) == (F.col("prediction") == 1)
    counted = asked.join(moves, ["symbol", "date"]).groupBy("model_version", F.trunc("date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("requests"), F.count_if(judged).alias("judged"), F.count_if(judged & right).alias("correct"))
    return counted.withColumn("accuracy", F.try_divide("correct", "judged"))


def feature_drift(spark: SparkSession, tables: str) -> DataFrame:
    """Per feature and month: how far the values in scoring requests are from the training data."""
    training = models.labelled_features(spark, tables).select(*FEATURES).unpivot([], FEATURES, "feature", "value")
    requests = models.first_requests(src.score_requests(spark, tables)).select(F.trunc("sent_at", "month").alias("month"), *FEATURES)
    live = requests.unpivot("month", FEATURES, "feature", "value")
    return distribution_distance(live.where(F.col("value").isNotNull() & ~F.isnan("value")), training)


def walk_forward(rows: DataFrame, n: int = models.TRAINING_ROWS, whole: bool = False) -> DataFrame:
    """Backtest of labelled rows per symbol and calendar year: symbol, year, n_train, bars, accuracy,
    strategy_return and hold_return.

    Each year's model is fitted on the symbol's ``n`` latest rows before it, so windows overlap. If
    each series fits one task (``whole``), that task cuts the windows; else a row is copied to every year
    whose window reaches it. Years whose training rows lack a label, or whose fit does not converge, are left out. A return multiplies next_close / close over the year's rows (only those
    predicted to rise, for the strategy); rows where either is zero count as 1.
    """
    def fit(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values("bar_ts")
        row = {"symbol": part["symbol"].iloc[0], "year": part["year"].iloc[0], "n_train": len(part), "intercept": None, "weights": None}
        if part["label"].nunique() == 2:
            try:
                beta = logistic.newton_fit(part[FEATURES].to_numpy(float), part["label"].to_numpy(float))
                row |= {"intercept": float(beta[0]), "weights": [float(w) for w in beta[1:]]}
            except logistic.NotConverged:
                pass
        return pd.DataFrame([row])

    if whole:
        def fit_years(series: pd.DataFrame) -> pd.DataFrame:
            series = series.sort_values("bar_ts")
            begins = series.reset_index(drop=True).drop_duplicates("year").index
            return pd.concat([fit(series.iloc[max(0, b - n):b].assign(year=series["year"].iloc[b])) for b in begins if b] or [pd.DataFrame(columns=FIT_COLUMNS)])

        placed = rows.withColumn("year", F.year("bar_ts"))
        return _traded(placed, placed.select("symbol", "year", "bar_ts", *FEATURES, "label").groupBy("symbol").applyInPandas(fit_years, FITS))

    placed = with_position(rows, ["symbol"], ["bar_ts"]).withColumn("year", F.year("bar_ts"))
    years = placed.groupBy("symbol", "year").agg(F.min(SEQ).alias("begins"))
    starts = years.groupBy("symbol").agg(F.collect_list(F.struct("year", "begins")).alias("years"))  # one entry per calendar year
    reached = F.filter("years", lambda y: (y["begins"] > F.col(SEQ)) & (y["begins"] - n <= F.col(SEQ)))
    training = placed.join(starts, "symbol").select("symbol", F.explode(reached).alias("y"), "bar_ts", *FEATURES, "label").select(
        "symbol", "y.year", "bar_ts", *FEATURES, "label")
    return _traded(placed, training.groupBy("symbol", "year").applyInPandas(fit, FITS))


def _traded(placed: DataFrame, fits: DataFrame) -> DataFrame:
    """Each year's rows traded by that year's fit."""
    fits = fits.where("intercept IS NOT NULL").withColumn("features", F.array(*map(F.lit, FEATURES)))
    rise = (sigmoid(linear_score()) >= 0.5).cast("int")
    growth = F.when((F.col("close") != 0) & (F.col("next_close") != 0), F.log(F.col("next_close") / F.col("close"))).otherwise(0.0)
    return placed.join(fits, ["symbol", "year"]).withColumn("rise", rise).groupBy("symbol", "year").agg(
        F.first("n_train").alias("n_train"), F.count(F.lit(1)).alias("bars"), F.avg((F.col("rise") == F.col("label")).cast("double")).alias("accuracy"),
        F.expm1(F.sum(growth * F.col("rise"))).alias("strategy_return"), F.expm1(F.sum(growth)).alias("hold_return"))


def walk_forward_backtest(spark: SparkSession, tables: str) -> DataFrame:
    """The direction model traded year by year, trained on earlier bars only."""
    return bars.by_length(
        spark, tables, lambda lines, whole: walk_forward(feat.labelled_closes(cur.closes(lines, whole), whole), whole=whole))


LIVE_ACCURACY_SQL = f"""
WITH daily AS (SELECT symbol, date, close FROM ({curated.INTRADAY_TO_DAILY_SQL}) WHERE close IS NOT NULL),
asked AS (
  SELECT s.request_id, s.model_version, s.prediction, r.symbol, CAST(r.sent_at AS DATE) AS d
  FROM ({models.SCORE_JOB_SQL}) s
  JOIN (SELECT request_id, arg_min_null(symbol, received_at) AS symbol, arg_min_null(sent_at, received_at) AS sent_at
        FROM score_requests GROUP BY request_id) r USING (request_id)
  WHERE s.status = 'ok' AND r.symbol IS NOT NULL
),
moves AS (
  SELECT a.request_id, arg_max(p.close, p.date) FILTER (WHERE p.date < a.d) AS last, arg_min(p.close, p.date) FILTER (WHERE p.date >= a.d) AS next
  FROM asked a JOIN daily p ON p.symbol = a.symbol GROUP BY a.request_id
)
SELECT model_version, CAST(date_trunc('month', d) AS DATE) AS month, count(*) AS requests,
  count(*) FILTER (WHERE last IS NOT NULL AND next IS NOT NULL) AS judged,
  count(*) FILTER (WHERE last IS NOT NULL AND next IS NOT NULL AND (next > last) = (prediction = 1)) AS correct,
  correct / nullif(judged, 0) AS accuracy
FROM asked LEFT JOIN moves USING (request_id) GROUP BY 1, 2
"""

FEATURE_DRIFT_SQL = bars.BAR_PIPELINE_CTES_SQL + """,
firsts AS (
  SELECT CAST(date_trunc('month', arg_min_null(sent_at, received_at)) AS DATE) AS month,
    arg_min_null(daily_return, received_at) AS daily_return, arg_min_null(ma_7, received_at) AS ma_7, arg_min_null(ma_14, received_at) AS ma_14,
    arg_min_null(ma_30, received_at) AS ma_30, arg_min_null(volatility_14, received_at) AS volatility_14
  FROM score_requests GROUP BY request_id
),
live AS (SELECT * FROM (UNPIVOT firsts ON daily_return, ma_7, ma_14, ma_30, volatility_14 INTO NAME feature VALUE v) WHERE NOT isnan(v)),
features AS (SELECT daily_return, ma_7, ma_14, ma_30, volatility_14 FROM labelled_rows),
training AS (SELECT * FROM (UNPIVOT features ON daily_return, ma_7, ma_14, ma_30, volatility_14 INTO NAME feature VALUE v)),
months AS (SELECT feature, month, count(*) AS live_rows FROM live GROUP BY 1, 2),
sizes AS (SELECT feature, count(*) AS training_rows FROM training GROUP BY 1),
points AS (
  SELECT feature, month, v, sum(l) AS l, sum(t) AS t FROM (
    SELECT feature, month, v, 1 AS l, 0 AS t FROM live UNION ALL
    SELECT feature, month, v, 0, 1 FROM training JOIN months USING (feature)) GROUP BY 1, 2, 3
),
shares AS (
  SELECT feature, month, sum(l) OVER w AS l, sum(t) OVER w AS t FROM points WINDOW w AS (PARTITION BY feature, month ORDER BY v)
)
SELECT feature, month, any_value(live_rows) AS live_rows, any_value(training_rows) AS training_rows, max(abs(l / live_rows - t / training_rows)) AS distance
FROM shares JOIN months USING (feature, month) JOIN sizes USING (feature) GROUP BY feature, month
"""
