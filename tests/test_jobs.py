"""Jobs on small deliveries built here: increments, restatements, reruns and restarts."""

import csv
import os
import tempfile
import uuid
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from pricelake.operators import curate as cur
from pricelake.plans import jobs
from pricelake.schemas import CURATED_COLUMNS, INDICATOR_COLUMNS, MARKS, RAW, TABLES
from pricelake.session import checkpoint_root
from pricelake.sources import zones


def _raw(spark, rows):
    # Made-up raw-zone lines: (batch_id, line_no, symbol, date, close, load time)
    full = []
    for b, n, s, d, c, ts in rows:
        full.append((b, n, s, d, c, c, c, c, "100", None, None, ts, ts.date()))
    return spark.createDataFrame(full, RAW)


def _bars(n, start=date(2024, 1, 1)):
    return [(start + timedelta(days=i)).isoformat() for i in range(n)]


def _wh(spark):
    return zones.open_warehouse(spark, f"{checkpoint_root(spark)}/tests/{uuid.uuid4().hex}")


def _sorted(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_split_loads_equal_one_load(spark):
    days = _bars(40)
    t1, t2 = datetime(2024, 3, 1, 8), datetime(2024, 3, 2, 8)
    both = [(1, i + 1, "S", d, str(100 + i), t1) for i, d in enumerate(days[:35])] + \
           [(2, i + 1, "S", d, str(200 + i), t2) for i, d in enumerate(days[35:])]
    raw = _raw(spark, both)
    inc = _wh(spark)
    jobs.clean(spark, inc, raw.where(F.col("batch_id") == 1))
    jobs.indicators(spark, inc, zones.read_curated(spark, inc))
    jobs.clean(spark, inc, raw)
    jobs.indicators(spark, inc, zones.read_curated(spark, inc))
    full = _wh(spark)
    jobs.clean(spark, full, raw, full_refresh=True)
    jobs.indicators(spark, full, zones.read_curated(spark, full), full_refresh=True)
    assert _sorted(zones.read_curated(spark, inc), CURATED_COLUMNS) == _sorted(zones.read_curated(spark, full), CURATED_COLUMNS)
    assert _sorted(zones.read_indicators(spark, inc), INDICATOR_COLUMNS) == \
        _sorted(zones.read_indicators(spark, full), INDICATOR_COLUMNS)
    assert zones.read_indicators(spark, inc).count() == 40


def test_restated_bar_wins_and_rerun_changes_nothing(spark):
    days = _bars(10)
    t1, t2 = datetime(2024, 3, 1, 8), datetime(2024, 3, 5, 8)
    rows = [(1, i + 1, "S", d, "10", t1) for i, d in enumerate(days)] + [(2, 1, "S", days[2], "20", t2)]
    raw = _raw(spark, rows)
    wh = _wh(spark)
    jobs.clean(spark, wh, raw.where(F.col("batch_id") == 1))
    jobs.clean(spark, wh, raw)
    first = _sorted(zones.read_curated(spark, wh), CURATED_COLUMNS)
    assert [r for r in first if r[1] == datetime(2024, 1, 3)][0][6] == 20.0
    jobs.clean(spark, wh, raw)
    assert _sorted(zones.read_curated(spark, wh), CURATED_COLUMNS) == first


def test_stop_after_data_write_keeps_marks_and_rerun_adds_no_duplicates(spark):
    rows = [(1, i + 1, "S", d, "10", datetime(2024, 3, 1, 8)) for i, d in enumerate(_bars(5))]
    raw = _raw(spark, rows)
    wh = _wh(spark)
    with pytest.raises(jobs.RunInterrupted):
        jobs.clean(spark, wh, raw, stop_before_marks=True)
    assert zones.read_marks(spark, wh) is None
    jobs.clean(spark, wh, raw)
    assert zones.read_curated(spark, wh).count() == 5
    marks = zones.read_marks(spark, wh).collect()
    assert [(m.symbol, m.stage, m.mark_date) for m in marks] == [("S", "clean", date(2024, 3, 1))]
    # Nothing is pending any more: the run changes nothing.
    assert jobs.clean(spark, wh, raw).count() == 0


def test_symbol_with_leading_zeros_survives_a_round_trip(spark):
    raw = _raw(spark, [(1, 1, "007", "2024-01-01", "5", datetime(2024, 2, 1))])
    wh = _wh(spark)
    jobs.clean(spark, wh, raw, full_refresh=True)
    assert [r.symbol for r in zones.read_curated(spark, wh).collect()] == ["007"]


def test_month_read_prunes_partitions(spark):
    raw = _raw(spark, [(1, i + 1, "S", d, "5", datetime(2024, 3, 1)) for i, d in enumerate(_bars(70))])
    wh = _wh(spark)
    jobs.clean(spark, wh, raw, full_refresh=True)
    df = jobs.read_month(spark, wh, "S", 2024, 2)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "month" in plan
    assert df.count() == 29


def _delivery(spark, dates):
    # One made-up file with a line per date, as it is delivered.
    loaded = datetime(2024, 3, 1, 8)
    batches = spark.createDataFrame(
        [(1, "S", "feed", "/in/s.csv", "date,open,high,low,close,volume", loaded)], TABLES["load_batches"])
    lines = [(1, k + 1, "S", d, "5", "6", "4", "5", "100", None, None) for k, d in enumerate(dates)]
    return batches, spark.createDataFrame(lines, TABLES["bar_lines"])


def test_loading_the_same_files_again_adds_nothing(spark):
    wh = _wh(spark)
    batches, lines = _delivery(spark, _bars(3))
    assert jobs.ingest(spark, wh, batches, lines).rows_processed == 3
    again = jobs.ingest(spark, wh, batches, lines)
    assert (again.rows_processed, again.status) == (0, "success")
    assert zones.read_raw(spark, wh).count() == 3


def test_undated_lines_are_quarantined_once_and_marked(spark):
    wh = _wh(spark)
    first = _raw(spark, [(1, 1, "S", "2024-01-02", "5", datetime(2024, 3, 1, 8))])
    jobs.clean(spark, wh, first)
    undated = _raw(spark, [(2, 1, "S", "2021-02-30", "5", datetime(2024, 3, 2, 8))])
    with pytest.raises(jobs.RunInterrupted):
        jobs.clean(spark, wh, undated, stop_before_marks=True)
    jobs.clean(spark, wh, undated)
    jobs.clean(spark, wh, undated)
    assert spark.read.parquet(wh.quarantine_lines).count() == 1
    assert zones.read_curated(spark, wh).count() == 1
    marks = {r["stage"]: r["mark_date"] for r in zones.read_marks(spark, wh).collect()}
    assert marks["clean"] == date(2024, 3, 2)


def test_the_raw_zone_has_few_folders_for_many_symbols_and_days(spark):
    wh = _wh(spark)
    rows = [(n, 1, f"S{n % 40}", "2024-01-02", "5", datetime(2024, 3, 1 + n % 25, 8)) for n in range(200)]
    raw = _raw(spark, rows)
    zones.append_partitions(raw, wh.raw)
    assert len({os.path.dirname(f) for f in zones.read_raw(spark, wh).inputFiles()}) <= zones.SYMBOL_GROUPS
    assert _sorted(zones.read_raw(spark, wh), ["batch_id", "symbol", "ingestion_date"]) == _sorted(raw, ["batch_id", "symbol", "ingestion_date"])


def test_a_full_refresh_shuffles_whole_bars_only_by_month_and_by_chunk(spark):
    lines = cur.type_lines(_raw(spark, [(1, 1, "S", "2024-01-02", "5", datetime(2024, 3, 1, 8))]), keep=["ingestion_timestamp"])
    rows = jobs.compute_indicators(cur.curate(lines), zones.empty(spark, MARKS), full_refresh=True)
    plan = rows._jdf.queryExecution().executedPlan().toString()
    # Two of whole bars; the numbers of bars by month take three small ones.
    assert plan.count("Exchange hashpartitioning") == 5
