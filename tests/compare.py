"""Row-set comparison of a Spark result with an expected table, tolerant of float rounding."""

from __future__ import annotations

import math

import pandas as pd
import pyarrow as pa


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        v = v.tolist()
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime()
    return v


def _close(a, b, rel: float, abs_tol: float) -> bool:
    a, b = _norm(a), _norm(b)
    if isinstance(a, list) and isinstance(b, list):
        return len(a) == len(b) and all(_close(x, y, rel, abs_tol) for x, y in zip(a, b))
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_tol)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    return a == b


def rows_of(table: pa.Table) -> list[dict]:
    return table.to_pylist()


def assert_same_rows(actual: pa.Table, expected: pa.Table, key: list[str],
                     rel: float = 1e-9, abs_tol: float = 1e-12) -> None:
    assert actual.column_names == expected.column_names, (actual.column_names, expected.column_names)
    a, e = rows_of(actual), rows_of(expected)
    assert len(a) == len(e), f"row count {len(a)} != expected {len(e)}"

    def k(r):
        return tuple((x is None, str(_norm(x))) for x in (r[c] for c in key))

    a_sorted, e_sorted = sorted(a, key=k), sorted(e, key=k)
    keys_a = [k(r) for r in a_sorted]
    assert len(set(keys_a)) == len(keys_a), "key repeats in the result"
    bad = []
    for ra, re_ in zip(a_sorted, e_sorted):
        for c in actual.column_names:
            if not _close(ra[c], re_[c], rel, abs_tol):
                bad.append((tuple(ra[x] for x in key), c, ra[c], re_[c]))
    assert not bad, f"{len(bad)} differing cells, first: {bad[:5]}"
