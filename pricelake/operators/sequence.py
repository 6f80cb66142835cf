"""Row-ordered series operators that never put a whole series in one task.

A plain ``Window.partitionBy("symbol")`` sends every bar of a symbol to one task, so one
symbol with a third of all rows (a long intraday history) would become one giant task.  Here a
series is instead:

1. numbered: each row gets its 1-based position ``_seq`` within its key, computed per
   (key, time block) and shifted by the row counts of earlier blocks, which is a small table
   (one row per block);
2. cut into chunks of ``chunk_rows`` positions; the last ``lookback`` rows of a chunk are also
   copied into the next chunk (and the first ``lookahead`` rows into the previous one) as
   read-only context;
3. evaluated with windows partitioned by (key, chunk), and the context copies dropped.

Results equal a window over the whole series, because every frame that reaches at most
``lookback`` rows back and ``lookahead`` rows ahead sees exactly the rows it would have seen.

Most series are short, though. Those that are known to fit one task skip all this (``whole``): they
take a plain window, for which rows partitioned by key are not shuffled again.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

DEFAULT_CHUNK_ROWS = 100_000

SEQ = "_seq"


def month_block(order_col: str) -> Column:
    """Time block used to number rows: the month of the first ordering column.

    With at most one row per second a block stays small enough for one task, and the table of
    block sizes stays far smaller than the rows.
    """
    return F.date_trunc("month", F.col(order_col))


def by_length(rows: DataFrame, counts: DataFrame, build: Callable[[DataFrame, bool], DataFrame], key: str = "symbol",
              longest: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """``build(rows, whole)`` for the keys that fit one task (``whole``) and, if there are any, for the others.

    ``counts`` has the key and ``rows``, how many it has at most. Keys with more than ``longest`` are few, one
    for so many rows, so their names are listed and pushed into the scans.
    """
    long = [r[0] for r in counts.groupBy(key).agg(F.sum("rows").alias("n")).where(F.col("n") > longest).select(key).collect()]
    named = [k for k in long if k is not None]
    if not long:
        return build(rows, True)
    is_long = F.coalesce(F.col(key).isin(named), F.lit(None in long))
    return build(rows.where(~is_long), True).unionByName(build(rows.where(is_long), False))


def with_position(df: DataFrame, key: Sequence[str], order: Sequence[str],
                  block: Column | Sequence[str] | None = None, name: str = SEQ) -> DataFrame:
    """Add ``name``: the 1-based position of each row within ``key`` by ``order``.

    ``order`` must be unique within ``key`` and ``block``, a column or the names of several (by default the
    month), must not decrease along it.  Work is partitioned by (key, block), so a key's rows are spread over its
    blocks, and rows that already lie so are not shuffled again.
    """
    key, order = list(key), list(order)
    if block is None or isinstance(block, Column):
        df, block = df.withColumn("_blk", month_block(order[0]) if block is None else block), ["_blk"]
    local = df.withColumn("_pos", F.row_number().over(Window.partitionBy(*key, *block).orderBy(*order)))
    sizes = local.groupBy(*key, *block).agg(F.max("_pos").alias("_n"))
    before = Window.partitionBy(*key).orderBy(*block).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(*key, *block, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    return (
        local.join(offsets, [*key, *block])
        .withColumn(name, (F.col("_off") + F.col("_pos")).cast("bigint"))
        .drop("_blk", "_pos", "_off")
    )


def over_series(df: DataFrame, key: Sequence[str], order: Sequence[str],
                compute: Callable[[DataFrame, WindowSpec], DataFrame],
                lookback: int, lookahead: int = 0,
                chunk_rows: int = DEFAULT_CHUNK_ROWS, block: Column | Sequence[str] | None = None,
                keep_position: bool = False, whole: bool = False) -> DataFrame:
    """Apply ``compute(frame, w)`` where ``w`` orders each key's rows by ``order``.

    ``compute`` may use any window over ``w`` whose frame stays within ``lookback`` rows
    before and ``lookahead`` rows after the current row (``lag``, ``lead``, trailing
    ``rowsBetween`` frames).  Positions are kept as ``_seq`` when ``keep_position``. With
    ``whole`` each key's rows go to one task.
    """
    key, order = list(key), list(order)
    if whole:
        w = Window.partitionBy(*key).orderBy(*order)
        out = compute(df, w)
        return out.withColumn(SEQ, F.row_number().over(w).cast("bigint")) if keep_position else out.drop(SEQ)
    if not (0 <= lookback < chunk_rows and 0 <= lookahead < chunk_rows):
        raise ValueError("lookback and lookahead must be smaller than chunk_rows")
    seq = df if SEQ in df.columns else with_position(df, key, order, block)
    pos0 = F.col(SEQ) - 1
    chunk = F.floor(pos0 / F.lit(chunk_rows)).cast("bigint")
    within = pos0 % F.lit(chunk_rows)

    def copy(c: Column, home: bool) -> Column:
        return F.struct(c.alias("_chunk"), F.lit(home).alias("_home"))

    copies = [copy(chunk, True)]
    if lookback:
        copies.append(F.when(within >= chunk_rows - lookback, copy(chunk + 1, False)))
    if lookahead:
        copies.append(F.when((within < lookahead) & (chunk > 0), copy(chunk - 1, False)))
    exploded = (
        seq.withColumn("_copy", F.explode(F.filter(F.array(*copies), lambda c: c.isNotNull())))
        .withColumns({"_chunk": F.col("_copy._chunk"), "_home": F.col("_copy._home")})
        .drop("_copy")
    )
    w = Window.partitionBy(*key, "_chunk").orderBy(SEQ)
    out = compute(exploded, w).where(F.col("_home")).drop("_chunk", "_home")
    return out if keep_position else out.drop(SEQ)
