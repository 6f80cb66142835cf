"""Direction models: labelled features, training, registry and scoring."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelake.functions.model import linear_score, sigmoid
from pricelake.operators import curate as cur
from pricelake.operators import features as feat
from pricelake.operators import logistic
from pricelake.operators.indicators import add_indicators, indicator_lookback
from pricelake.operators.sequence import by_length
from pricelake.plans import bars
from pricelake.plans.runs import any_bad_feature
from pricelake.schemas import FEATURES, INDICATORS, MODELS
from pricelake.session import materialize, new_run_dir, stage
from pricelake.sources import snapshots, zones
from pricelake.sources import tables as src
from pricelake.sources.versions import MANIFEST

# Cap on each symbol's training rows and the share held out for testing.
TRAINING_ROWS = 10_000
TEST_SHARE = 0.2
SPLIT_SEED = 42


def labelled_features(spark: SparkSession, tables: str) -> DataFrame:
    """Indicator rows with the next bar's close and an up/down label, complete rows only."""
    return bars.by_length(spark, tables, lambda lines, whole: feat.labelled_closes(cur.closes(lines, whole), whole))


def latest_labelled(lines: DataFrame, whole: bool, n: int = TRAINING_ROWS) -> DataFrame:
    """The ``n`` latest labelled rows of each symbol of accepted typed lines; ``whole`` as in ``over_series``."""
    return feat.latest_rows(feat.labelled_closes(cur.closes(lines, whole), whole), n, whole=whole)


def training_window(spark: SparkSession, tables: str, n: int = TRAINING_ROWS) -> DataFrame:
    """Each symbol's ``n`` most recent labelled rows."""
    return bars.by_length(spark, tables, lambda lines, whole: latest_labelled(lines, whole, n)).select(*feat.LABELLED_COLUMNS)


def stored_window(spark: SparkSession, wh: zones.Warehouse, symbols: Sequence[str] | None = None) -> DataFrame:
    """The training window of each symbol of the stored indicator table.

    The table's manifest says how long each series is, and only the columns of the window are read.
    """
    table = zones.indicator_table(spark, wh)
    manifest = zones.or_empty(table.manifest(), MANIFEST)
    rows = zones.or_empty(table.read(manifest=manifest), INDICATORS).select("symbol", "bar_ts", "close", *FEATURES)
    if symbols is not None:
        rows = rows.where(F.col("symbol").isin(list(symbols)))
    return by_length(rows, manifest, lambda part, whole: feat.latest_rows(feat.labelled(part, whole=whole), TRAINING_ROWS, whole=whole))


class ModelNotFound(KeyError):
    pass


def model_lookup(spark: SparkSession, tables: str, model_version: str = "v1") -> DataFrame:
    """The registered model row of ``model_version``; an absent version raises."""
    m = src.models(spark, tables).where(F.col("model_version") == model_version)
    if m.isEmpty():
        raise ModelNotFound(f"model version {model_version!r} is not registered")
    return m


def _models_checked(models: DataFrame) -> DataFrame:
    """The models table; an empty one raises."""
    if models.isEmpty():
        raise ModelNotFound("the model table is empty")
    return models


def applying_models(rows: DataFrame, models: DataFrame) -> DataFrame:
    """Pair rows with every model that applies to their symbol: models with a NULL symbol apply
    to all symbols, others only to their own. ``rows`` are gone through once."""
    m = models.select("symbol", F.struct("model_version", "intercept", "weights", "features").alias("m"))
    pooled = m.where(F.col("symbol").isNull()).agg(F.collect_list("m").alias("_pooled"))  # one row
    own = m.where(F.col("symbol").isNotNull()).groupBy("symbol").agg(F.collect_list("m").alias("_own"))
    paired = rows.join(own, "symbol", "left").crossJoin(F.broadcast(pooled))
    applying = F.explode(F.concat("_pooled", F.coalesce("_own", F.array())))
    return paired.select(*rows.columns, applying.alias("_m")).select(*rows.columns, "_m.*")


def model_backtest_accuracy(spark: SparkSession, tables: str) -> DataFrame:
    """How often each registered model predicts the next bar's direction on each symbol."""
    rows = labelled_features(spark, tables)
    pairs = applying_models(rows, _models_checked(src.models(spark, tables)))
    predicted = (sigmoid(linear_score()) > 0.5).cast("int")
    g = pairs.withColumn("_ok", predicted == F.col("label")).groupBy("model_version", "symbol").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if("_ok").alias("correct")
    )
    return g.withColumn("accuracy", F.col("correct") / F.col("rows"))


def latest_features(lines: DataFrame, whole: bool) -> DataFrame:
    """``symbol, bar_ts`` and features of each symbol's latest bar, from only the bars that these depend on.

    ``lines`` are accepted typed lines; ``whole`` as in ``over_series``.
    """
    recent = feat.latest_rows(cur.closes(lines, whole), indicator_lookback() + 1, whole=whole)
    newest = F.max_by(F.struct("bar_ts", *FEATURES), "bar_ts").alias("l")
    return add_indicators(recent, whole=True).groupBy("symbol").agg(newest).select("symbol", "l.*")


def score_latest_bars(spark: SparkSession, tables: str, model_version: str = "v2") -> DataFrame:
    """Next-bar direction forecast for each symbol's latest indicator bar under one model."""
    model = model_lookup(spark, tables, model_version)
    pairs = applying_models(bars.by_length(spark, tables, latest_features), model)
    p = sigmoid(linear_score())
    return pairs.select("symbol", "bar_ts", "model_version", p.alias("probability"),
                        F.when(p.isNotNull(), (p >= 0.5).cast("int")).alias("prediction"))


def first_requests(requests: DataFrame) -> DataFrame:
    """One row per ``request_id``: its payload with the earliest arrival (retries repeat it)."""
    payload = [c for c in requests.columns if c not in ("request_id", "received_at")]
    first = F.min_by(F.struct(*payload), "received_at")
    return requests.groupBy("request_id").agg(first.alias("_p"), F.min("received_at").alias("received_at")) \
        .select("request_id", "_p.*", "received_at")


def score_requests(requests: DataFrame, models: DataFrame) -> DataFrame:
    """Score each request with its requested model.

    ``status``: ``unknown_model`` when the version is NULL or not registered, else
    ``missing_feature`` when a feature is NULL or NaN, else ``ok``.
    """
    m = models.select(F.col("model_version").alias("_v"), "intercept", "weights", "features")
    j = requests.join(m, requests.model_version == m._v, "left")
    status = (F.when(F.col("_v").isNull(), "unknown_model")
              .when(any_bad_feature(), "missing_feature")
              .otherwise("ok"))
    p = sigmoid(linear_score())
    return j.withColumn("status", status).select(
        "request_id", "model_version",
        F.when(F.col("status") == "ok", p).alias("probability"),
        F.when(F.col("status") == "ok", (p >= 0.5).cast("int")).alias("prediction"),
        "status", "received_at",
    )


def score_job(spark: SparkSession, tables: str, predictions: str | None = None) -> DataFrame:
    """Score every distinct request and append the predictions to a prediction table."""
    models = src.models(spark, tables)
    checked = _models_checked(models)
    scored = score_requests(first_requests(src.score_requests(spark, tables)), checked)
    out = predictions or new_run_dir(spark, "predictions")
    if snapshots.path_exists(spark, out):  # requests answered by an earlier run
        scored = scored.join(spark.read.parquet(out).select("request_id"), "request_id", "left_anti")
    scored.write.mode("append").parquet(out)
    return spark.read.parquet(out)


def utc_now() -> datetime:
    return datetime.now(timezone.utc).replace(tzinfo=None)


def register_models(spark: SparkSession, registry: str, rows: DataFrame) -> None:
    """Add ``rows`` to the model registry, replacing rows with the same (version, symbol)."""
    new = rows.select(*MODELS.names)
    named = new.select(F.col("model_version").alias("_v"), F.col("symbol").alias("_s")).distinct()

    def change(_: int, old: DataFrame | None) -> DataFrame:
        if old is None:
            return new
        same = (F.col("model_version") == F.col("_v")) & F.col("symbol").eqNullSafe(F.col("_s"))
        return old.join(named, same, "left_anti").unionByName(new)

    snapshots.update(spark, registry, MODELS, change)


def train_models(rows: DataFrame, model_version: str, by_time: bool = False,
                 seed: int = SPLIT_SEED, test_share: float = TEST_SHARE) -> DataFrame:
    """Per-symbol fits over training rows; output keeps ``status`` for skipped symbols."""
    split = None if by_time else feat.split_hash(seed)
    fits = logistic.fit_per_symbol(rows, FEATURES, test_share, split=split, by_time=by_time)
    return fits.select(
        F.lit(model_version).alias("model_version"), "symbol", "n_train", "n_test", "intercept", "weights",
        F.array(*[F.lit(f) for f in FEATURES]).alias("features"), "accuracy", "status",
    )


def train_latest(spark: SparkSession, tables: str, model_version: str, n: int, by_time: bool = False) -> DataFrame:
    """Fits over each symbol's ``n`` latest labelled rows."""
    return train_models(training_window(spark, tables, n), model_version, by_time)


def train_job(spark: SparkSession, tables: str, model_version: str = "v1", n: int = TRAINING_ROWS,
              registry: str | None = None) -> DataFrame:
    """Fit, evaluate and register one direction model per symbol from its latest labelled rows.

    Symbols skipped for too few rows or a single label class are listed in the run's
    ``skipped`` table beside the registry.
    """
    reg = registry or new_run_dir(spark, "models")
    fits = train_latest(spark, tables, model_version, n)
    fits = materialize(fits.withColumn("saved_at", F.lit(utc_now()).cast("timestamp_ntz")))
    fits.where(F.col("status") != "ok").select("model_version", "symbol", "n_train", "n_test", "status") \
        .write.mode("append").parquet(f"{reg}/_skipped")
    ok = fits.where(F.col("status") == "ok")
    register_models(spark, reg, ok)
    return ok.select("model_version", "symbol", "n_train", "n_test", "intercept", "weights", "features",
                     "accuracy", "saved_at")


def time_split_train(spark: SparkSession, tables: str, model_version: str = "v1t",
                     n: int = TRAINING_ROWS) -> DataFrame:
    """Per symbol: fit on earlier rows, test on the latest ``ceil(0.2 n)``."""
    fits = train_latest(spark, tables, model_version, n, by_time=True)
    return fits.where(F.col("status") == "ok").select(
        "symbol", "model_version", "n_train", "n_test", "intercept", "weights", "features", "accuracy"
    )


def pooled_direction_model(spark: SparkSession, tables: str, model_version: str = "pooled",
                           seed: int = SPLIT_SEED, registry: str | None = None) -> DataFrame:
    """One model over all symbols' labelled rows, fitted with distributed Newton steps, tested on a
    seeded hash split of exactly ``ceil(0.2 n)`` rows, and registered with a NULL symbol."""
    rows = stage(labelled_features(spark, tables))
    split = stage(feat.hash_split(rows, TEST_SHARE, seed))
    train = split.where(~F.col("is_test"))
    beta = logistic.fit_pooled(train, FEATURES)
    z = sum((float(beta[i + 1]) * F.col(f) for i, f in enumerate(FEATURES)), F.lit(float(beta[0])))
    test = split.where(F.col("is_test"))
    stats = test.agg(
        F.count(F.lit(1)).alias("n_test"),
        F.avg(((sigmoid(z) > 0.5).cast("int") == F.col("label")).cast("double")).alias("accuracy"),
    ).first()
    n_train = train.count()
    row = [(model_version, int(n_train), int(stats["n_test"]), float(beta[0]), [float(b) for b in beta[1:]],
            list(FEATURES), stats["accuracy"])]
    out = spark.createDataFrame(
        row, "model_version string, n_train int, n_test int, intercept double, weights array<double>, "
             "features array<string>, accuracy double")
    reg = registry or new_run_dir(spark, "models")
    register_models(spark, reg, out.select(
        "model_version", F.lit(None).cast("string").alias("symbol"), "intercept", "weights", "features",
        "accuracy", F.lit(utc_now()).cast("timestamp_ntz").alias("saved_at")))
    return out


# DuckDB statements of what the queries above return, over the delivered tables.
_SCORE_SQL = """1 / (1 + exp(-(intercept + list_reduce(list_transform(list_zip(weights, features),
  lambda p: p[1] * CASE p[2] WHEN 'daily_return' THEN daily_return WHEN 'ma_7' THEN ma_7 WHEN 'ma_14' THEN ma_14
                   WHEN 'ma_30' THEN ma_30 WHEN 'volatility_14' THEN volatility_14 END), lambda a, b: a + b))))"""

LABELLED_FEATURES_SQL = bars.BAR_PIPELINE_CTES_SQL + """
SELECT * FROM labelled_rows
"""

TRAINING_WINDOW_SQL = bars.BAR_PIPELINE_CTES_SQL + """
SELECT symbol, bar_ts, daily_return, ma_7, ma_14, ma_30, volatility_14, close, next_close, label
FROM (SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY bar_ts DESC) AS rn FROM labelled_rows)
WHERE rn <= 10000
"""

MODEL_LOOKUP_SQL = """
SELECT * FROM models WHERE model_version = 'v1'
"""

MODEL_BACKTEST_ACCURACY_SQL = bars.BAR_PIPELINE_CTES_SQL + """,
pairs AS (
  SELECT m.model_version, r.symbol, r.label, """ + _SCORE_SQL + """ AS p
  FROM labelled_rows r JOIN models m ON m.symbol IS NULL OR m.symbol = r.symbol
)
SELECT model_version, symbol, count(*) AS rows, count(*) FILTER (WHERE CAST(p > 0.5 AS INTEGER) = label) AS correct,
  count(*) FILTER (WHERE CAST(p > 0.5 AS INTEGER) = label) / count(*) AS accuracy
FROM pairs GROUP BY 1, 2
"""

SCORE_LATEST_BARS_SQL = bars.BAR_PIPELINE_CTES_SQL + """,
latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY bar_ts DESC) AS rn FROM indicators) WHERE rn = 1
),
scored AS (
  SELECT l.symbol, l.bar_ts, m.model_version, """ + _SCORE_SQL + """ AS probability
  FROM latest l JOIN models m ON m.model_version = 'v2' AND (m.symbol IS NULL OR m.symbol = l.symbol)
)
SELECT symbol, bar_ts, model_version, probability, CAST(probability >= 0.5 AS INTEGER) AS prediction FROM scored
"""

SCORE_JOB_SQL = """
WITH r AS (
  SELECT request_id, arg_min_null(model_version, received_at) AS model_version,
    arg_min_null(daily_return, received_at) AS daily_return, arg_min_null(ma_7, received_at) AS ma_7,
    arg_min_null(ma_14, received_at) AS ma_14, arg_min_null(ma_30, received_at) AS ma_30,
    arg_min_null(volatility_14, received_at) AS volatility_14, min(received_at) AS received_at
  FROM score_requests GROUP BY request_id
),
j AS (
  SELECT r.*, m.model_version AS mv, m.intercept, m.weights, m.features,
    CASE WHEN m.model_version IS NULL THEN 'unknown_model'
         WHEN r.daily_return IS NULL OR isnan(r.daily_return) OR r.ma_7 IS NULL OR isnan(r.ma_7)
           OR r.ma_14 IS NULL OR isnan(r.ma_14) OR r.ma_30 IS NULL OR isnan(r.ma_30)
           OR r.volatility_14 IS NULL OR isnan(r.volatility_14) THEN 'missing_feature' ELSE 'ok' END AS status
  FROM r LEFT JOIN models m ON m.model_version = r.model_version
)
SELECT request_id, model_version,
  CASE WHEN status = 'ok' THEN """ + _SCORE_SQL + """ END AS probability,
  CASE WHEN status = 'ok' THEN CAST(""" + _SCORE_SQL + """ >= 0.5 AS INTEGER) END AS prediction,
  status, received_at
FROM j
"""
