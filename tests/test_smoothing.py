"""Smoothed indicators against a plain loop over each series, on made-up closes."""

import math
import random
from datetime import datetime, timedelta

import pytest

from pricelake.operators.smoothing import add_rsi_macd


def _expected(closes):
    out, fast, slow, signal, up, down = [], None, None, None, None, None
    for i, c in enumerate(closes):
        mean = lambda old, new, a: new if old is None else a * new + (1 - a) * old
        fast, slow = mean(fast, c, 2 / 13), mean(slow, c, 2 / 27)
        signal = mean(signal, fast - slow, 2 / 10)
        if i:
            change = c - closes[i - 1]
            up, down = mean(up, max(change, 0), 1 / 14), mean(down, max(-change, 0), 1 / 14)
        out.append((100 * up / (up + down) if i and up + down else None, fast - slow, signal))
    return out


@pytest.mark.parametrize(("chunk_rows", "whole"), [(7, False), (1000, False), (1000, True)])
def test_smoothed_indicators_equal_a_plain_loop(spark, chunk_rows, whole):
    draw = random.Random(1)
    series = {"LONG": [draw.uniform(5, 9) for _ in range(90)], "FLAT": [3.0] * 20, "LATE": [4.0] * 9 + [5.0, 4.5], "ONE": [2.0], "NONE": []}
    start = datetime(2024, 1, 1)
    rows = [(s, start + timedelta(hours=2 * i), c, 0) for s, closes in series.items() for i, c in enumerate(closes)]
    rows += [(s, start + timedelta(hours=5), None, 0) for s in series]  # a missing close does not interrupt the series
    bars = spark.createDataFrame(rows, "symbol string, bar_ts timestamp_ntz, close double, change int")
    got = {}
    for r in sorted(add_rsi_macd(bars, chunk_rows, whole).collect(), key=lambda r: r["bar_ts"]):
        got.setdefault(r["symbol"], []).append((r["rsi"], r["macd"], r["macd_signal"]))
    assert set(got) == {s for s, closes in series.items() if closes}
    for s, values in got.items():
        for a, b in zip(values, _expected(series[s]), strict=True):
            assert all(x is y is None or math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-9) for x, y in zip(a, b)), (s, a, b)
