"""Per-symbol rolling indicators over bars ordered by ``bar_ts``.

Frames count rows, not calendar days, and have no minimum size: the first ``ma_30`` is the
first close, ``volatility_14`` needs two returns.  A NULL close occupies its slot in a frame
but is skipped by the average.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from pricelake.operators.sequence import DEFAULT_CHUNK_ROWS, over_series

# Moving-average lengths (bars) and the volatility length (returns) of the indicator table.
MA_LENGTHS = (7, 14, 30)
VOLATILITY_LENGTH = 14


def simple_return(price: str, w: WindowSpec) -> Column:
    """(price - previous price) / previous price; NULL on the first row, on a NULL price and
    when the previous price is zero."""
    prev = F.lag(price).over(w)
    return F.when(prev != 0, (F.col(price) - prev) / prev)


def moving_average(col: str, n: int, w: WindowSpec) -> Column:
    """Mean of the non-NULL values over this row and the ``n - 1`` before it."""
    return F.avg(col).over(w.rowsBetween(1 - n, 0))


def rolling_stddev(col: str, n: int, w: WindowSpec) -> Column:
    """Sample standard deviation over this row and the ``n - 1`` before; NULL below two values."""
    return F.stddev_samp(col).over(w.rowsBetween(1 - n, 0))


def indicator_lookback(ma_lengths: Sequence[int] = MA_LENGTHS,
                       volatility_length: int = VOLATILITY_LENGTH) -> int:
    """Earlier rows a bar's indicators depend on."""
    return max(max(ma_lengths) - 1, volatility_length)


def indicator_columns(frame: DataFrame, w: WindowSpec, ma_lengths: Sequence[int] = MA_LENGTHS,
                      volatility_length: int = VOLATILITY_LENGTH) -> DataFrame:
    """Add the indicators to rows that ``w`` orders."""
    frame = frame.withColumn("daily_return", simple_return("close", w))
    cols = {f"ma_{n}": moving_average("close", n, w) for n in ma_lengths}
    cols[f"volatility_{volatility_length}"] = rolling_stddev("daily_return", volatility_length, w)
    return frame.withColumns(cols)


def add_indicators(bars: DataFrame, key: Sequence[str] = ("symbol",), order: Sequence[str] = ("bar_ts",),
                   ma_lengths: Sequence[int] = MA_LENGTHS, volatility_length: int = VOLATILITY_LENGTH,
                   chunk_rows: int = DEFAULT_CHUNK_ROWS, keep_position: bool = False,
                   block: Sequence[str] | None = None, whole: bool = False) -> DataFrame:
    """Add ``daily_return``, ``ma_<n>`` for each length and ``volatility_<n>``.

    All windows share one partitioning and ordering, so they run after a single exchange.
    With ``keep_position`` the series position ``_seq`` stays, so a later series operator
    (labels, crossovers) reuses it instead of numbering the rows again. ``block`` names the columns
    of a series' blocks if ``bars`` are partitioned by them (see ``with_position``); ``whole`` says that
    each series fits one task.
    """
    def compute(frame: DataFrame, w: WindowSpec) -> DataFrame:
        return indicator_columns(frame, w, ma_lengths, volatility_length)

    return over_series(bars, key, order, compute, indicator_lookback(ma_lengths, volatility_length),
                       chunk_rows=chunk_rows, block=block, keep_position=keep_position, whole=whole)


def add_moving_average(bars: DataFrame, n: int, name: str | None = None, col: str = "close",
                       key: Sequence[str] = ("symbol",), order: Sequence[str] = ("bar_ts",),
                       chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Add one ``n``-row trailing mean of ``col`` (default name ``sma_<n>``)."""
    out = name or f"sma_{n}"
    return over_series(bars, key, order, lambda f, w: f.withColumn(out, moving_average(col, n, w)),
                       n - 1, chunk_rows=chunk_rows)
