"""Large inputs are gone through, shuffled and kept no more often than needed."""

import uuid
from datetime import datetime

from pyspark.sql import functions as F

from pricelake.operators import drift
from pricelake.operators.indicators import add_indicators
from pricelake.plans import bars, jobs, models
from pricelake.schemas import FEATURES
from pricelake.session import checkpoint_root
from tests.test_jobs import _bars, _delivery, _raw, _sorted, _wh


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def _stored(spark, n):
    # Made-up bars of two symbols with their indicators stored.
    wh = _wh(spark)
    rows = [(b, i + 1, s, d, str(100 + i * b % 7), datetime(2024, 6, 1)) for b, s in ((1, "A"), (2, "B")) for i, d in enumerate(_bars(n))]
    jobs.clean(spark, wh, _raw(spark, rows))
    return wh, jobs.indicators(spark, wh)


def test_training_values_are_counted_once_and_placed_between_the_cuts(spark):
    training = spark.range(5000).select(F.lit("ma_7").alias("feature"), (F.col("id") % 1000).cast("double").alias("value"))
    live = spark.createDataFrame([("ma_7", "2024-01", float(v)) for v in (249, 499, 2000)], "feature string, month string, value double")
    distance = drift.distribution_distance(live, training)
    assert "Range (" not in _plan(distance)
    assert [(r["live_rows"], r["training_rows"], round(r["distance"], 9)) for r in distance.collect()] == [(3, 5000, round(1 / 3, 9))]
    cuts = [float(c) for c in range(1, drift.PIECES)]
    values = [(cuts, v) for v in (0.0, 1.0, 1.5, 128.0, 254.5, 255.0, 256.0)]
    placed = drift._with_piece(spark.createDataFrame(values, "cuts array<double>, value double"))
    assert [r["piece"] for r in placed.orderBy("value").collect()] == [0, 0, 1, 127, 254, 254, 255]


def test_accepted_lines_are_read_without_validating_their_files_again(spark):
    tables = f"{checkpoint_root(spark)}/tests/{uuid.uuid4().hex}"
    for name, table in zip(("load_batches", "bar_lines"), _delivery(spark, _bars(3))):
        table.write.parquet(f"{tables}/{name}.parquet")
    lines = bars.accepted_raw_lines(spark, tables)
    assert lines.count() == 3
    # One scan of the lines, one of the load times.
    assert _plan(lines).count("FileScan parquet") == 2 and "BroadcastHashJoin" in _plan(lines)


def test_an_indicator_run_keeps_its_rows_by_column(spark):
    _, rows = _stored(spark, 40)
    assert rows.count() == 80 and rows.inputFiles()


def test_the_stored_training_window_takes_one_shuffle(spark):
    wh, rows = _stored(spark, 40)
    window = models.stored_window(spark, wh)
    assert _plan(window).count("Exchange hashpartitioning") == 1
    assert window.count() == 2 * 37
    assert models.stored_window(spark, wh, ["B"]).select("symbol").distinct().collect() == [("B",)]
    assert models.stored_window(spark, _wh(spark)).count() == 0


def test_models_are_paired_with_rows_in_one_pass(spark):
    rows = spark.range(3).select(F.element_at(F.array(F.lit("A"), F.lit("B"), F.lit(None)), (F.col("id") + 1).cast("int")).alias("symbol"))
    made_up = [("all", None, 0.0, [1.0], ["ma_7"]), ("own", "A", 0.0, [1.0], ["ma_7"])]
    table = spark.createDataFrame(made_up, "model_version string, symbol string, intercept double, weights array<double>, features array<string>")
    pairs = models.applying_models(rows, table)
    assert _plan(pairs).count("Range (") == 1
    assert {tuple(r) for r in pairs.select("symbol", "model_version").collect()} == {("A", "all"), ("A", "own"), ("B", "all"), (None, "all")}
    assert models.applying_models(rows, table.where("symbol IS NOT NULL")).count() == 1


def test_the_latest_features_need_only_the_latest_bars(spark):
    made_up = [(s, datetime.fromisoformat(d), float(100 + i * i % 13), i, datetime(2024, 6, 1), 1) for s in "AB" for i, d in enumerate(_bars(50))]
    lines = spark.createDataFrame(made_up, "symbol string, bar_ts timestamp_ntz, close double, line_no int, ingestion_timestamp timestamp_ntz, batch_id long")
    full = add_indicators(lines).where("line_no = 49")
    for whole in (True, False):
        got = _sorted(models.latest_features(lines, whole), ["symbol", "bar_ts", *FEATURES])
        assert [[round(v, 9) for v in r[2:]] for r in got] == [[round(v, 9) for v in r[2:]] for r in _sorted(full, ["symbol", "bar_ts", *FEATURES])]


def test_each_step_of_the_pooled_fit_reads_only_its_columns(spark, monkeypatch):
    # Made-up labelled rows.
    rows = spark.range(50).select(
        F.lit("A").alias("symbol"), F.timestamp_seconds("id").cast("timestamp_ntz").alias("bar_ts"),
        *[F.rand(k).alias(f) for k, f in enumerate(FEATURES)], (F.col("id") % 2).cast("int").alias("label"))
    monkeypatch.setattr(models, "labelled_features", lambda *_: rows)
    fitted = []
    monkeypatch.setattr(models.logistic, "fit_pooled", lambda train, _: fitted.append(train) or [0.0] * 6)
    assert models.pooled_direction_model(spark, "").first()["n_test"] == 10
    assert fitted[0].inputFiles()
