"""Tables that change in one step: emptied months, stopped and simultaneous runs, repairs."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F
from pricelake.plans import jobs
from pricelake.sources import zones
from tests.test_jobs import _bars, _raw, _wh


def _months(spark, wh):
    rows = zones.curated_table(spark, wh).manifest().collect()
    return {(r["symbol"], r["year"], r["month"]): r["rows"] for r in rows}


def test_full_refresh_removes_emptied_months_of_the_selected_symbols(spark):
    loaded = datetime(2024, 6, 1)
    both = [(b, i + 1, s, d, "5", loaded) for b, s in ((1, "A"), (2, "B")) for i, d in enumerate(_bars(40))]
    wh = _wh(spark)
    jobs.clean(spark, wh, _raw(spark, both), full_refresh=True)
    fewer = _raw(spark, [r for r in both if r[3] < "2024-01-11"])
    jobs.clean(spark, wh, fewer, symbols=["A"], full_refresh=True)
    assert _months(spark, wh) == {("A", 2024, 1): 10, ("B", 2024, 1): 31, ("B", 2024, 2): 9}
    assert zones.read_curated(spark, wh).count() == 50
    assert jobs.read_month(spark, wh, "A", 2024, 2).count() == 0
    jobs.clean(spark, wh, fewer.limit(0), full_refresh=True)
    assert zones.read_curated(spark, wh).count() == 0
