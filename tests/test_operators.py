"""Operators on small inputs built here, including odd rows."""

import math
from datetime import date, datetime

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from pricelake.functions import cells
from pricelake.functions.model import linear_score, sigmoid
from pricelake.operators import curate, sequence, validate
from pricelake.operators.indicators import add_indicators
from pricelake.operators.sequence import over_series, with_position
from pricelake.schemas import BAR_LINES, LOAD_BATCHES


def test_cell_parsing(spark):
    rows = [
        (" 12.50 ", "1234.7", "2021-02-26", False),
        ("NA", "-3.9", "2021-02-30", False),
        ("abc", "n/a", "31/12/2020", False),
        ("1e5", "", "2021-02-26 23:59:59", False),
        (None, "NaN", "2021-2-3", False),
        ("-0.05", " 7 ", "2020-02-29 24:00:00", False),
    ]
    df = spark.createDataFrame(rows, "p string, v string, d string, x boolean")
    out = df.select(
        cells.parse_price("p").alias("p"), cells.parse_volume("v").alias("v"), cells.parse_bar_ts("d").alias("d"),
        cells.is_missing("p").alias("pm"), cells.is_bad("d", cells.parse_bar_ts("d")).alias("db"),
    ).collect()
    assert [r.p for r in out] == [12.5, None, None, None, None, -0.05]
    assert [r.v for r in out] == [1234, -3, None, None, None, 7]
    assert [r.d for r in out] == [datetime(2021, 2, 26), None, None, datetime(2021, 2, 26, 23, 59, 59), None, None]
    assert [r.pm for r in out] == [False, True, False, False, True, False]
    assert [r.db for r in out] == [False, True, True, False, True, True]


def _lines(spark, rows):
    # Made-up bar lines for the test: (batch_id, line_no, symbol, date, open, high, low, close, volume)
    full = [r + (None, None) for r in rows]
    return spark.createDataFrame(full, BAR_LINES)


def _batches(spark, rows):
    return spark.createDataFrame(rows, LOAD_BATCHES)


def test_first_failing_rule_and_accepted_oddities(spark):
    ts = datetime(2024, 1, 2, 3, 4, 5)
    hdr = "date,open,high,low,close,volume"
    batches = _batches(spark, [
        (1, "A", "f", "p1", hdr, ts), (2, "B", "f", "p2", hdr, ts), (3, "C", "f", "p3", hdr, ts),
        (4, "D", "f", "p4", "date,open,high,low,Close,volume", ts), (5, "E", "f", "p5", hdr, ts),
    ])
    lines = _lines(spark, [
        (1, 1, "A", "2024-01-01", "-1", "2", "1", "1", "-5"),     # negative open and negative volume
        (2, 1, "B", "2024-01-01", "0", "1", "1", "0", "0"),       # zeros and high == low pass
        (2, 2, "B", "2024-01-02", "NA", "NaN", "2", "5", "x"),    # missing and bad cells pass
        (2, 3, "B", "2024-01-03", "9", "3", "-1", "9", "1"),      # negative low, open above high pass
        (3, 1, "C", "2024-01-01", "1", "1", "2", "1", "1"),       # high below low
        (4, 1, "D", "2024-01-01", "1", "2", "1", "1", "1"),
    ])
    typed = curate.type_lines(lines)
    v = {r.batch_id: (r.rule, r.violations) for r in validate.with_verdict(
        validate.batch_rule_counts(batches, typed)).collect()}
    assert v == {1: ("negative_open", 1), 2: (None, None), 3: ("high_below_low", 1),
                 4: ("missing_columns", 0), 5: ("empty", 0)}


def test_latest_load_wins_with_ties(spark):
    t1, t2 = datetime(2024, 1, 1), datetime(2024, 1, 2)
    rows = [("S", datetime(2023, 5, 1), 1.0, t1, 10, 1), ("S", datetime(2023, 5, 1), 2.0, t2, 5, 1),
            ("S", datetime(2023, 5, 1), 3.0, t2, 7, 1), ("S", datetime(2023, 5, 1), 4.0, t2, 7, 2)]
    df = spark.createDataFrame(rows, "symbol string, bar_ts timestamp_ntz, close double, "
                                     "ingestion_timestamp timestamp_ntz, batch_id long, line_no int")
    out = curate.latest_wins(df).collect()
    assert len(out) == 1 and out[0].close == 4.0


def test_chunked_windows_equal_one_window_with_a_hot_key(spark):
    rng = np.random.default_rng(7)
    rows = []
    for s, n in (("HOT", 3000), ("a", 40), ("b", 1)):
        for i in range(n):
            close = None if rng.random() < 0.05 else float(rng.integers(0, 5))
            rows.append((s, datetime(2024, 1, 1, i // 3600, (i // 60) % 60, i % 60), close))
    bars = spark.createDataFrame(rows, "symbol string, bar_ts timestamp_ntz, close double")
    chunked = add_indicators(bars, chunk_rows=64)
    w = Window.partitionBy("symbol").orderBy("bar_ts")
    prev = F.lag("close").over(w)
    plain = bars.withColumn("daily_return", F.when(prev != 0, (F.col("close") - prev) / prev)) \
        .withColumn("ma_30", F.avg("close").over(w.rowsBetween(-29, 0))) \
        .withColumn("volatility_14", F.stddev_samp("daily_return").over(w.rowsBetween(-13, 0)))
    a = {(r.symbol, r.bar_ts): r for r in chunked.collect()}
    b = {(r.symbol, r.bar_ts): r for r in plain.collect()}
    assert a.keys() == b.keys()
    for k in a:
        for c in ("daily_return", "ma_30", "volatility_14"):
            x, y = a[k][c], b[k][c]
            assert (x is None and y is None) or math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-12), (k, c, x, y)


def test_positions_and_lookahead(spark):
    rows = [("k", i, float(i)) for i in range(500)] + [("j", i, float(-i)) for i in range(3)]
    df = spark.createDataFrame(rows, "k string, t long, v double")
    pos = with_position(df, ["k"], ["t"], block=(F.col("t") / 37).cast("long"))
    assert all(r._seq == r.t + 1 for r in pos.collect())
    out = over_series(df, ["k"], ["t"], lambda f, w: f.withColumn("nxt", F.lead("v").over(w)), 0, lookahead=1,
                      chunk_rows=16, block=(F.col("t") / 37).cast("long"))
    got = {(r.k, r.t): r.nxt for r in out.collect()}
    assert got[("k", 15)] == 16.0 and got[("k", 499)] is None and got[("j", 2)] is None


def test_all_zero_model_scores_one_half(spark):
    df = spark.createDataFrame([(0.0, [0.0] * 5, ["volatility_14", "daily_return", "ma_7", "ma_14", "ma_30"],
                                 0.01, 1.0, 1.0, 1.0, 0.1)],
                               "intercept double, weights array<double>, features array<string>, daily_return double, "
                               "ma_7 double, ma_14 double, ma_30 double, volatility_14 double")
    p = df.select(sigmoid(linear_score()).alias("p")).first().p
    assert p == 0.5 and int(p >= 0.5) == 1 and int(p > 0.5) == 0
