"""Parsing of delivered text cells into typed bar values.

A cell is *missing* when it is NULL or, after trimming spaces, one of the missing-value tokens.
A present cell that does not parse becomes NULL and is counted as *bad*.  Neither kind ever
breaks a validation rule.  All parsing is built-in expressions, so it stays inside whole-stage
code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Cell texts (after trimming spaces) that mean "no value"; matched case-sensitively.
MISSING_TOKENS = ["", "NA", "N/A", "n/a", "NaN", "null"]

# A plain decimal number: optional minus sign, digits, optional fraction.
DECIMAL_PATTERN = r"^-?[0-9]+(\.[0-9]+)?\z"

# A bar time: yyyy-MM-dd, optionally followed by HH:mm:ss.
BAR_TS_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?\z"

# The six cells every bar line should carry.
BAR_CELLS = ["date", "open", "high", "low", "close", "volume"]


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_missing(cell: Column | str) -> Column:
    c = _col(cell)
    return c.isNull() | F.trim(c).isin(MISSING_TOKENS)


def parse_price(cell: Column | str) -> Column:
    """Plain decimal text to double; anything else NULL."""
    t = F.trim(_col(cell))
    return F.when(t.rlike(DECIMAL_PATTERN), t.cast("double"))


def parse_volume(cell: Column | str) -> Column:
    """Plain decimal text to a whole number, truncated toward zero; anything else NULL."""
    t = F.trim(_col(cell))
    whole = F.regexp_extract(t, r"^(-?[0-9]+)", 1)
    return F.when(t.rlike(DECIMAL_PATTERN), whole.try_cast("bigint"))


def parse_bar_ts(cell: Column | str) -> Column:
    """``yyyy-MM-dd`` (midnight) or ``yyyy-MM-dd HH:mm:ss`` naming a real calendar time."""
    t = F.trim(_col(cell))
    has_time = F.length(t) == 19

    def part(pos: int, n: int) -> Column:
        return F.substring(t, pos, n).cast("int")

    def time_part(pos: int) -> Column:
        return F.when(has_time, part(pos, 2)).otherwise(F.lit(0))

    ts = F.try_make_timestamp_ntz(
        part(1, 4), part(6, 2), part(9, 2), time_part(12), time_part(15), time_part(18)
    )
    return F.when(t.rlike(BAR_TS_PATTERN), ts)


def is_bad(cell: Column | str, parsed: Column) -> Column:
    """A present cell that failed to parse."""
    return ~is_missing(cell) & parsed.isNull()


PARSERS = {
    "date": parse_bar_ts,
    "open": parse_price,
    "high": parse_price,
    "low": parse_price,
    "close": parse_price,
    "volume": parse_volume,
}
