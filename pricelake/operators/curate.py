"""Typing of delivered lines and the latest-load-wins merge into curated bars."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelake.functions.cells import BAR_CELLS, PARSERS, is_bad
from pricelake.schemas import CURATED_COLUMNS, MONTH


def type_lines(lines: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Parse the six bar cells of each line.

    Output: ``batch_id, line_no, symbol, bar_ts, open, high, low, close, volume, adj_close,
    memo, bad_cells`` where ``bad_cells`` counts present cells that did not parse, then the
    columns named in ``keep`` as they are.
    """
    parsed = {c: PARSERS[c](F.col(c)) for c in BAR_CELLS}
    bad = sum((is_bad(F.col(c), parsed[c]).cast("int") for c in BAR_CELLS), F.lit(0))
    return lines.select(
        "batch_id", "line_no", "symbol",
        parsed["date"].alias("bar_ts"),
        *[parsed[c].alias(c) for c in BAR_CELLS[1:]],
        "adj_close", "memo",
        bad.cast("int").alias("bad_cells"),
        *keep,
    )


# Which line wins among deliveries of one (symbol, bar_ts): latest load, then batch, then line.
WIN_ORDER = ["ingestion_timestamp", "batch_id", "line_no"]


def latest_wins(stamped_lines: DataFrame, key: tuple[str, ...] = ("symbol", "bar_ts")) -> DataFrame:
    """Keep one line per key: the one from the latest load (ties: higher batch_id, then line_no).

    ``max_by`` is an ordinary aggregate, so it combines map-side before the shuffle and only
    one candidate per key and task crosses the network.
    """
    value_cols = [c for c in stamped_lines.columns if c not in key]
    winner = F.max_by(
        F.struct(*[F.col(c) for c in value_cols]),
        F.struct(*[F.col(c) for c in WIN_ORDER]),
    )
    return stamped_lines.groupBy(*key).agg(winner.alias("_w")).select(*key, "_w.*")


def to_curated(merged: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Curated bar columns from merged typed lines carrying ``ingestion_timestamp``, ``year`` and
    ``month``, then the columns named in ``keep`` as they are."""
    date = F.to_date("bar_ts")
    return merged.select(
        "symbol", "bar_ts", date.alias("date"),
        "open", "high", "low", "close", "volume", "adj_close", "memo",
        "ingestion_timestamp",
        F.to_date("ingestion_timestamp").alias("ingestion_date"),
        "year", "month", *keep,
    ).select(*CURATED_COLUMNS, *keep)


def _merged(stamped_lines: DataFrame, values: Sequence[str], whole: bool) -> DataFrame:
    """``symbol, bar_ts, year, month`` and ``values`` of the winning line of each (symbol, bar_ts)."""
    year, month = F.year("bar_ts").alias("year"), F.month("bar_ts").alias("month")
    dated = stamped_lines.where(F.col("bar_ts").isNotNull()).select("symbol", "bar_ts", *values, *WIN_ORDER)
    if whole:
        return latest_wins(dated.repartition("symbol")).select("*", year, month)
    return latest_wins(dated.select("*", year, month).repartition(*MONTH), (*MONTH, "bar_ts"))


def curate(stamped_lines: DataFrame, whole: bool = False) -> DataFrame:
    """Typed lines of accepted batches (with ``ingestion_timestamp``) to curated bars: lines
    without a parseable date are set aside, then the latest load wins per (symbol, bar_ts).

    Lines are shuffled once, by the month of a symbol. That serves the merge, the numbering of a
    symbol's bars and the bar tables alike. With ``whole`` all lines of a symbol go to one task, which
    also serves windows over its series.
    """
    return to_curated(_merged(stamped_lines, ["open", "high", "low", "close", "volume", "adj_close", "memo"], whole))


def closes(stamped_lines: DataFrame, whole: bool = False) -> DataFrame:
    """``symbol, bar_ts, close, year, month`` of the curated bars, without shuffling their other columns."""
    return _merged(stamped_lines, ["close"], whole).select("symbol", "bar_ts", "close", "year", "month")
