"""Exponentially smoothed indicators over series of any length: MACD and relative strength.

A smoothed average depends on every earlier bar, so no fixed number of earlier rows gives it. But
it is linear: what a chunk of bars adds does not depend on what came before, and what came before
only fades by a known factor.  Each chunk is therefore smoothed on its own, starting from zero; the
chunks' last values, one row each, are chained; and every row adds what is left of its chunk's start.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from pricelake.operators.sequence import DEFAULT_CHUNK_ROWS, SEQ, over_series

# Weights of the newest value: averages over 12, 26 and 9 bars, and over 14 gains or losses.
FAST, SLOW, SIGNAL, STRENGTH = 2 / 13, 2 / 27, 2 / 10, 1 / 14
STATE = ["fast", "slow", "signal", "up", "down"]


def faded(start: dict, k) -> dict:
    """What is left of the averages ``start`` after ``k`` further bars; numbers or columns.

    The signal line smooths the difference of the other two, so it also keeps a part of theirs.
    """
    keep = 1 - SIGNAL

    def into_signal(name: str, weight: float):
        rest = 1 - weight
        return start[name] * (SIGNAL * rest / (rest - keep)) * (rest**k - keep**k)

    return {
        "fast": start["fast"] * (1 - FAST) ** k,
        "slow": start["slow"] * (1 - SLOW) ** k,
        "signal": start["signal"] * keep**k + into_signal("fast", FAST) - into_signal("slow", SLOW),
        "up": start["up"] * (1 - STRENGTH) ** k,
        "down": start["down"] * (1 - STRENGTH) ** k,
    }


def _smooth_chunk(rows: pd.DataFrame) -> pd.DataFrame:
    """The averages of one chunk's bars if they were all zero before it."""
    rows = rows.sort_values(SEQ)

    def smooth(values: np.ndarray, weight: float) -> np.ndarray:
        return pd.Series(np.append(0.0, values)).ewm(alpha=weight, adjust=False).mean().to_numpy()[1:]

    close, change = rows["close"].to_numpy(), rows["change"].fillna(0.0).to_numpy()
    fast, slow = smooth(close, FAST), smooth(close, SLOW)
    return rows.assign(
        fast=fast, slow=slow, signal=smooth(fast - slow, SIGNAL),
        up=smooth(np.maximum(change, 0), STRENGTH), down=smooth(np.maximum(-change, 0), STRENGTH),
    )


def _before_first(first: dict | pd.Series) -> dict:
    """The averages before a series' first bar that leave them at that bar's values."""
    return {"fast": first["close"], "slow": first["close"], "signal": 0.0, "up": max(first["change"], 0.0), "down": max(-first["change"], 0.0)}


def _smooth_series(rows: pd.DataFrame) -> pd.DataFrame:
    """The averages of a whole series."""
    rows = _smooth_chunk(rows)
    left = faded(_before_first(rows.iloc[0]), rows[SEQ].to_numpy(dtype=float))
    return rows.assign(**{c: rows[c] + left[c] for c in STATE})


def _chain(chunks: pd.DataFrame) -> pd.DataFrame:
    """The averages before each chunk of one symbol, from the chunks' own last values."""
    chunks = chunks.sort_values("chunk")
    state = _before_first(chunks.iloc[0])
    before = []
    for chunk in chunks.to_dict("records"):
        before.append([chunk["symbol"], chunk["chunk"], *[state[c] for c in STATE]])
        left = faded(state, chunk["n"])
        state = {c: left[c] + chunk[c] for c in STATE}
    return pd.DataFrame(before, columns=["symbol", "chunk", *STATE])


def add_rsi_macd(bars: DataFrame, chunk_rows: int = DEFAULT_CHUNK_ROWS, whole: bool = False) -> DataFrame:
    """(symbol, bar_ts, close, rsi, macd, macd_signal) of all bars with a close.

    Averages start at their first value. ``rsi`` is NULL on a symbol's first bar and as long as its
    close has never changed. Series that fit one task (``whole``) need no chunks.
    """
    def changes(frame: DataFrame, w: WindowSpec) -> DataFrame:
        # The first bar borrows the second one's change, which leaves the averages of gains and losses at their first value.
        return frame.withColumn("change", F.coalesce(F.col("close") - F.lag("close").over(w), F.lead("close").over(w) - F.col("close"), F.lit(0.0)))

    priced = bars.where(F.col("close").isNotNull()).select("symbol", "bar_ts", "close")
    series = over_series(priced, ["symbol"], ["bar_ts"], changes, 1, 1, chunk_rows=chunk_rows, keep_position=True, whole=whole)
    averages = ", ".join(f"{c} double" for c in STATE)
    if whole:
        schema = f"symbol string, bar_ts timestamp_ntz, close double, {SEQ} long, change double, {averages}"
        return _strength_and_macd(series.select("symbol", "bar_ts", "close", SEQ, "change").groupBy("symbol").applyInPandas(_smooth_series, schema))
    series = series.withColumn("chunk", F.floor((F.col(SEQ) - 1) / chunk_rows).cast("long"))
    schema = f"symbol string, bar_ts timestamp_ntz, close double, {SEQ} long, change double, chunk long, {averages}"
    smoothed = series.select("symbol", "bar_ts", "close", SEQ, "change", "chunk").groupBy("symbol", "chunk").applyInPandas(_smooth_chunk, schema)
    ends = smoothed.groupBy("symbol", "chunk").agg(
        F.count(F.lit(1)).alias("n"), F.max_by(F.struct(*STATE), SEQ).alias("last"), F.min_by(F.struct("close", "change"), SEQ).alias("first"))
    starts = ends.select("symbol", "chunk", "n", "last.*", "first.*").groupBy("symbol").applyInPandas(
        _chain, f"symbol string, chunk long, {averages}")
    starts = starts.select("symbol", "chunk", F.struct(*STATE).alias("start"))
    left = faded({c: F.col(f"start.{c}") for c in STATE}, (F.col(SEQ) - F.col("chunk") * chunk_rows).cast("double"))
    total: dict[str, Column] = {c: F.col(c) + left[c] for c in STATE}
    return _strength_and_macd(smoothed.join(starts, ["symbol", "chunk"]).withColumns(total))


def _strength_and_macd(averages: DataFrame) -> DataFrame:
    return averages.select(
        "symbol", "bar_ts", "close",
        F.when((F.col(SEQ) > 1) & (F.col("up") + F.col("down") > 0), 100 * F.col("up") / (F.col("up") + F.col("down"))).alias("rsi"),
        (F.col("fast") - F.col("slow")).alias("macd"), F.col("signal").alias("macd_signal"),
    )
