"""Archived loads leave the raw zone once, whole, and can be stopped and repeated at any point."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from pricelake.plans import archive, jobs
from pricelake.schemas import CURATED_COLUMNS, MARKS, RAW
from pricelake.sources import snapshots, zones
from tests.test_jobs import _raw, _sorted, _wh

OLD, NEW = datetime(2022, 1, 5), datetime(2024, 1, 5)


def _stored(spark):
    # Made-up loads: only file 1 is old and cleaned; B's mark is too early, C has none.
    raw = _raw(spark, [
        (1, 1, "A", "2022-01-03", "5", OLD), (1, 2, "A", "2022-01-04", "6", OLD), (2, 1, "A", "2024-01-03", "7", NEW),
        (3, 1, "B", "2022-01-03", "8", OLD), (4, 1, "C", "2022-01-03", "9", OLD),
    ])
    wh = _wh(spark)
    zones.append_partitions(raw, wh.raw)
    marks = spark.createDataFrame(
        [("A", "clean", date(2023, 1, 1), NEW), ("B", "clean", date(2021, 1, 1), NEW), ("C", "clean", None, NEW)], MARKS)
    return wh, raw, marks


def _ids(df):
    return _sorted(df, ["batch_id", "line_no"])


def test_only_old_cleaned_loads_move_and_only_once(spark):
    wh, raw, marks = _stored(spark)
    assert _sorted(archive.archive(spark, wh, marks), ["batch_id", "symbol", "lines"]) == [(1, "A", 2)]
    assert archive.archive(spark, wh, marks).count() == 0
    assert _ids(zones.read_archive(spark, wh)) == [(1, 1), (1, 2)]
    assert _ids(zones.read_raw(spark, wh)) == [(2, 1), (3, 1), (4, 1)]
    assert _sorted(zones.read_loads(spark, wh).na.fill(""), RAW.names) == _sorted(raw.na.fill(""), RAW.names)


def test_a_full_refresh_after_the_move_gives_the_same_bars(spark):
    wh, raw, marks = _stored(spark)
    archive.archive(spark, wh, marks)
    before, after = _wh(spark), _wh(spark)
    jobs.clean(spark, before, raw, full_refresh=True)
    jobs.clean(spark, after, zones.read_loads(spark, wh), full_refresh=True)
    plain = [c for c in CURATED_COLUMNS if c not in ("adj_close", "memo")]
    assert _sorted(zones.read_curated(spark, after), plain) == _sorted(zones.read_curated(spark, before), plain)


@pytest.mark.parametrize("step", [(snapshots, "update"), (zones, "append_partitions")])
def test_a_stopped_move_loses_and_doubles_nothing(spark, monkeypatch, step):
    wh, raw, marks = _stored(spark)

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as m:
        m.setattr(*step, stop)
        with pytest.raises(RuntimeError, match="stopped"):
            archive.archive(spark, wh, marks)
    assert _ids(zones.read_loads(spark, wh)) == _ids(raw)
    archive.archive(spark, wh, marks)
    assert _ids(zones.read_archive(spark, wh)) == [(1, 1), (1, 2)]
    assert _ids(zones.read_loads(spark, wh)) == _ids(raw)


def test_a_copy_that_differs_is_not_listed(spark, monkeypatch):
    wh, raw, marks = _stored(spark)
    write = zones.append_partitions
    monkeypatch.setattr(zones, "append_partitions", lambda df, path: write(df.where(F.col("line_no") == 1), path))
    with pytest.raises(archive.CopyDiffers):
        archive.archive(spark, wh, marks)
    assert zones.read_archive(spark, wh) is None and _ids(zones.read_raw(spark, wh)) == _ids(raw)
