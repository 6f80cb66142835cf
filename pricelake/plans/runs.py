"""Reports over job run metrics and scoring requests."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricelake.schemas import FEATURES
from pricelake.sources import tables as src


def distinct_runs(spark: SparkSession, tables: str) -> DataFrame:
    """Job runs with each ``run_id`` once (a run pushed twice gives identical rows)."""
    return src.job_runs(spark, tables).dropDuplicates(["run_id"])


def job_duration_trend(spark: SparkSession, tables: str) -> DataFrame:
    """Weekly mean and maximum duration of successful runs per stage, with week-over-week change."""
    runs = distinct_runs(spark, tables).where(
        (F.col("status") == "success") & F.col("duration_seconds").isNotNull()
    )
    weekly = runs.groupBy("stage", F.to_date(F.date_trunc("week", "pushed_at")).alias("week_start")).agg(
        F.count(F.lit(1)).alias("runs"),
        F.avg("duration_seconds").alias("mean_duration"),
        F.max("duration_seconds").alias("max_duration"),
    )
    w = Window.partitionBy("stage").orderBy("week_start")
    prev = F.when(F.lag("week_start").over(w) == F.date_sub("week_start", 7), F.lag("mean_duration").over(w))
    return weekly.withColumn("prev_mean", prev).withColumn(
        "change", (F.col("mean_duration") - F.col("prev_mean")) / F.col("prev_mean")
    )


def job_failure_rate(spark: SparkSession, tables: str) -> DataFrame:
    """Daily runs, failures and failure share per stage, with rows processed by successful runs."""
    runs = distinct_runs(spark, tables)
    ok = F.col("status") == "success"
    return runs.groupBy("stage", F.to_date("pushed_at").alias("date")).agg(
        F.count(F.lit(1)).alias("runs"),
        F.count_if(F.col("status") == "failure").alias("failures"),
        (F.count_if(F.col("status") == "failure") / F.count(F.lit(1))).alias("failure_rate"),
        F.coalesce(F.sum(F.when(ok, F.col("rows_processed"))), F.lit(0)).cast("bigint").alias("rows_processed"),
    )


def run_duration_percentiles(spark: SparkSession, tables: str,
                             quantiles: Sequence[float] = (0.5, 0.9, 0.99),
                             accuracy: int = 10_000) -> DataFrame:
    """Approximate duration percentiles per stage and month (mergeable quantile sketches)."""
    runs = distinct_runs(spark, tables).where(F.col("duration_seconds").isNotNull())
    g = runs.groupBy("stage", F.to_date(F.date_trunc("month", "pushed_at")).alias("month_start")).agg(
        F.count(F.lit(1)).alias("runs"),
        F.percentile_approx("duration_seconds", list(quantiles), accuracy).alias("_q"),
    )
    names = [f"p{int(round(q * 100))}" for q in quantiles]
    return g.select("stage", "month_start", "runs", *[F.col("_q")[k].alias(n) for k, n in enumerate(names)])


def any_bad_feature(features: Sequence[str] = tuple(FEATURES)) -> F.Column:
    """True when any feature is NULL or NaN."""
    bad = [F.col(f).isNull() | F.isnan(f) for f in features]
    out = bad[0]
    for b in bad[1:]:
        out = out | b
    return out


def request_quality(spark: SparkSession, tables: str, late_after_minutes: int = 5) -> DataFrame:
    """Per day of ``sent_at``: requests, retries, unknown models, bad features and late arrivals."""
    req = src.score_requests(spark, tables)
    versions = src.models(spark, tables).select(F.col("model_version").alias("_v")).distinct()
    j = req.join(versions, req.model_version == versions._v, "left")
    unknown = F.col("model_version").isNull() | F.col("_v").isNull()
    late = F.col("received_at") > F.col("sent_at") + F.expr(f"INTERVAL {int(late_after_minutes)} MINUTES")
    g = j.groupBy(F.to_date("sent_at").alias("date")).agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_distinct("request_id").alias("distinct_requests"),
        F.count_if(unknown).alias("unknown_model"),
        F.count_if(any_bad_feature()).alias("bad_features"),
        F.count_if(late).alias("late"),
    )
    return g.select("date", "requests", "distinct_requests",
                    (F.col("requests") - F.col("distinct_requests")).alias("retries"),
                    "unknown_model", "bad_features", "late")


# DuckDB statements of what the reports above return, over the delivered tables.
JOB_DURATION_TREND_SQL = """
WITH runs AS (SELECT DISTINCT ON (run_id) * FROM job_runs),
weekly AS (
  SELECT stage, CAST(date_trunc('week', pushed_at) AS DATE) AS week_start, count(*) AS runs,
    avg(duration_seconds) AS mean_duration, max(duration_seconds) AS max_duration
  FROM runs WHERE status = 'success' AND duration_seconds IS NOT NULL GROUP BY 1, 2
)
SELECT w.*, p.mean_duration AS prev_mean, (w.mean_duration - p.mean_duration) / p.mean_duration AS change
FROM weekly w LEFT JOIN weekly p ON p.stage = w.stage AND p.week_start = w.week_start - INTERVAL 7 DAY
"""

JOB_FAILURE_RATE_SQL = """
WITH runs AS (SELECT DISTINCT ON (run_id) * FROM job_runs)
SELECT stage, CAST(pushed_at AS DATE) AS date, count(*) AS runs,
  count(*) FILTER (WHERE status = 'failure') AS failures,
  count(*) FILTER (WHERE status = 'failure') / count(*) AS failure_rate,
  CAST(coalesce(sum(rows_processed) FILTER (WHERE status = 'success'), 0) AS BIGINT) AS rows_processed
FROM runs GROUP BY 1, 2
"""

REQUEST_QUALITY_SQL = """
SELECT CAST(sent_at AS DATE) AS date, count(*) AS requests, count(DISTINCT request_id) AS distinct_requests,
  count(*) - count(DISTINCT request_id) AS retries,
  count(*) FILTER (WHERE model_version IS NULL OR model_version NOT IN (SELECT model_version FROM models)) AS unknown_model,
  count(*) FILTER (WHERE daily_return IS NULL OR isnan(daily_return) OR ma_7 IS NULL OR isnan(ma_7)
                   OR ma_14 IS NULL OR isnan(ma_14) OR ma_30 IS NULL OR isnan(ma_30)
                   OR volatility_14 IS NULL OR isnan(volatility_14)) AS bad_features,
  count(*) FILTER (WHERE received_at > sent_at + INTERVAL 5 MINUTE) AS late
FROM score_requests GROUP BY 1
"""
