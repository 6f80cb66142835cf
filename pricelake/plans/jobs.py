"""The pipeline jobs: ingest, clean, indicators and their full refreshes.

Every job is safe to rerun.  Data is written first, as a new version of the months it changes,
which readers see all at once; marks are written afterwards as a new complete snapshot.  A run
that stops between the two leaves the old marks, and the next run redoes the same work.  Runs for
different symbols may go on at the same time: each applies its change to what the others wrote.
"""

from __future__ import annotations

import time
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from pricelake.operators import curate as cur
from pricelake.operators import marks as mk
from pricelake.operators import validate as val
from pricelake.operators.indicators import add_indicators, indicator_lookback
from pricelake.operators.sequence import DEFAULT_CHUNK_ROWS, by_length
from pricelake.plans import bars
from pricelake.schemas import CURATED, CURATED_COLUMNS, INDICATOR_COLUMNS, INDICATORS, MARKS, MONTH, RAW
from pricelake.session import materialize, stage
from pricelake.sources import snapshots
from pricelake.sources import tables as src
from pricelake.sources import zones
from pricelake.sources.csv_files import read_delivered_csv
from pricelake.sources.versions import MANIFEST
from pricelake.sources.zones import Warehouse


class RunInterrupted(RuntimeError):
    """Raised when a run is stopped on purpose after its data write, before its marks."""


@dataclass
class RunReport:
    job_name: str
    stage: str
    rows_processed: int
    duration_seconds: float
    status: str


def utc_now() -> datetime:
    return datetime.now(timezone.utc).replace(tzinfo=None)


def record_run(spark: SparkSession, wh: Warehouse, report: RunReport) -> RunReport:
    """Append the run's metrics (rows, duration, status) to the warehouse's metrics table."""
    row = spark.range(1, numPartitions=1).select(
        F.lit(report.job_name).alias("job_name"), F.lit(report.stage).alias("stage"),
        F.lit(int(report.rows_processed)).cast("bigint").alias("rows_processed"),
        F.lit(float(report.duration_seconds)).alias("duration_seconds"), F.lit(report.status).alias("status"),
        F.lit(utc_now().isoformat(" ")).cast("timestamp_ntz").alias("pushed_at"))
    zones.append(row, wh.metrics)
    return report


def _timed(spark: SparkSession, wh: Warehouse, job: str, stage: str, body) -> RunReport:
    """Run ``body() -> rows`` and record it; a failure records 0 rows and re-raises."""
    start = time.monotonic()
    try:
        rows = body()
    except Exception:
        record_run(spark, wh, RunReport(job, stage, 0, time.monotonic() - start, "failure"))
        raise
    return record_run(spark, wh, RunReport(job, stage, rows, time.monotonic() - start, "success"))


def current_state(spark: SparkSession, wh: Warehouse, initial_log: DataFrame | None) -> DataFrame:
    """Marks in force: the warehouse's newest snapshot, else the given state log resolved, else none."""
    state = zones.read_marks(spark, wh)
    if state is not None:
        return state
    if initial_log is not None:
        return mk.current_marks(initial_log).select(*[f.name for f in MARKS.fields])
    return zones.empty(spark, MARKS)


def save_marks(spark: SparkSession, wh: Warehouse, initial: DataFrame, new: DataFrame, stage: str) -> None:
    """Publish the complete state with ``new`` (``symbol, mark_date``) applied to ``stage``.

    The other marks are those of the newest snapshot, which another run may have written since this
    one began, or of ``initial`` if there is none yet.
    """
    now = F.lit(utc_now()).cast("timestamp_ntz")

    def change(_: int, state: DataFrame | None) -> DataFrame:
        old = initial if state is None else state
        written = old.select("symbol", "stage", "written_at")
        return mk.upsert_marks(old, new, stage).join(written, ["symbol", "stage"], "left").select(
            "symbol", "stage", "mark_date", F.when(F.col("changed"), now).otherwise(F.col("written_at")).alias("written_at"))

    snapshots.update(spark, wh.state, MARKS, change)


# --------------------------------------------------------------------------- ingest


def ingest(spark: SparkSession, wh: Warehouse, batches: DataFrame, lines: DataFrame) -> RunReport:
    """Validate each delivered file whole; append accepted lines to the raw zone and rejected
    files to the quarantine.  Lines already in the raw zone (same batch and line) are skipped,
    so loading the same input again adds nothing."""
    def body() -> int:
        typed = cur.type_lines(lines).select("batch_id", "open", "high", "low", "close", "volume")
        verdicts = materialize(val.with_verdict(val.batch_rule_counts(batches, typed)))
        rejected = verdicts.where(~F.col("accepted")).select(
            "batch_id", "symbol", "source", "file_path", "ingestion_timestamp", "rule", "violations")
        old_q = zones.read_if_exists(spark, wh.quarantine, rejected.schema)
        if old_q is not None:
            rejected = rejected.join(old_q.select("batch_id"), "batch_id", "left_anti")
        zones.append(rejected, wh.quarantine)
        accepted = verdicts.where(F.col("accepted")).select("batch_id", "ingestion_timestamp")
        out = lines.join(accepted, "batch_id").withColumn("ingestion_date", F.to_date("ingestion_timestamp"))
        old = zones.read_loads(spark, wh)
        if old is not None:
            out = out.join(old.select("batch_id", "line_no"), ["batch_id", "line_no"], "left_anti")
        if out.isEmpty():
            return 0
        obs = Observation("ingest")
        zones.append_partitions(out.select(*[f.name for f in RAW.fields]).observe(obs, F.count(F.lit(1)).alias("rows")),
                                wh.raw)
        return int(obs.get.get("rows", 0) or 0)

    return _timed(spark, wh, "ingest_job", "ingestion", body)


def ingest_csv(spark: SparkSession, wh: Warehouse, batches: DataFrame) -> RunReport:
    """Ingest the CSV files that ``batches`` lists by path; see ``ingest``.

    Their lines are staged first, as ingesting reads them more than once and many small files are slow to open.
    """
    return ingest(spark, wh, batches, stage(read_delivered_csv(spark, batches)))


# --------------------------------------------------------------------------- clean


def merge_latest(stored: DataFrame, new_rows: DataFrame) -> DataFrame:
    """Union of stored and new bars, one per (symbol, bar_ts): the latest load wins and a new
    row wins a tie, so rerunning the same rows rewrites the same values."""
    both = stored.withColumn("_new", F.lit(0)).unionByName(new_rows.withColumn("_new", F.lit(1)))
    values = [c for c in CURATED_COLUMNS if c not in ("symbol", "bar_ts")]
    win = F.max_by(F.struct(*values), F.struct("ingestion_timestamp", "_new"))
    return both.groupBy("symbol", "bar_ts").agg(win.alias("_w")).select("symbol", "bar_ts", "_w.*")


def merge_newest(stored: DataFrame, new_rows: DataFrame) -> DataFrame:
    """Stored rows with those of the same (symbol, bar_ts) replaced and new ones added."""
    return stored.join(new_rows.select("symbol", "bar_ts"), ["symbol", "bar_ts"], "left_anti").unionByName(new_rows)


def selected(symbols: Sequence[str] | None) -> Column | None:
    """Filter for a list of symbols; None stands for all of them."""
    return None if symbols is None else F.col("symbol").isin(list(symbols))


def clean(spark: SparkSession, wh: Warehouse, raw_lines: DataFrame, marks_log: DataFrame | None = None,
          symbols: Sequence[str] | None = None, full_refresh: bool = False,
          stop_before_marks: bool = False) -> DataFrame:
    """Upsert bars of newly loaded lines into curated prices, then advance the clean marks.

    ``raw_lines`` has the raw zone's columns.  Pending lines are those of loads on a UTC day
    strictly after the symbol's clean mark; they are parsed once and kept for the steps of the run.
    A full refresh takes all lines and replaces everything stored of the selected symbols, months
    without rows included.  Returns the rows this run wrote for its pending lines; nothing changes
    when nothing is pending.
    """
    state = current_state(spark, wh, marks_log)
    scope = selected(symbols)
    lines = raw_lines if scope is None else raw_lines.where(scope)
    pending = lines if full_refresh else mk.after_mark(lines, state, "ingestion_date", "clean")
    typed = cur.type_lines(pending, keep=["ingestion_timestamp", "ingestion_date"])
    if not full_refresh:
        typed = stage(typed)
    loaded = typed.groupBy("symbol").agg(
        F.max("ingestion_date").alias("mark_date"), F.count(F.lit(1)).alias("lines"), F.count_if(F.col("bar_ts").isNull()).alias("undated"))
    if full_refresh:  # its lines are not kept, so they are gone through once for these counts
        loaded = stage(loaded)
    found, undated = loaded.agg(F.sum("lines"), F.sum("undated")).first()
    if not found and not full_refresh:
        return zones.empty(spark, CURATED)
    if undated:
        quarantine_lines(spark, wh, typed.where(F.col("bar_ts").isNull()))
    table = zones.curated_table(spark, wh)
    result: dict[str, DataFrame] = {}

    def body() -> int:
        new_rows = cur.curate(typed)
        version = table.replace(new_rows, scope) if full_refresh else table.upsert(new_rows, merge_latest)
        written = table.version(version).select(*CURATED_COLUMNS)
        result["rows"] = written if full_refresh else \
            mk.after_mark(written, state, "ingestion_date", "clean").select(*CURATED_COLUMNS)
        if stop_before_marks:
            raise RunInterrupted("clean run stopped after its data write")
        # Symbols whose pending lines all lack a date are done with too: their lines are quarantined.
        save_marks(spark, wh, state, loaded.select("symbol", "mark_date"), "clean")
        return written.count()

    _timed(spark, wh, "clean_job", "clean", body)
    return result["rows"]


def quarantine_lines(spark: SparkSession, wh: Warehouse, undated: DataFrame) -> None:
    """Set aside lines whose date does not parse, each once."""
    held = zones.read_if_exists(spark, wh.quarantine_lines, undated.schema)
    if held is not None:
        undated = undated.join(held.select("batch_id", "line_no"), ["batch_id", "line_no"], "left_anti")
    zones.append(undated, wh.quarantine_lines)


# --------------------------------------------------------------------------- indicators


def compute_indicators(curated: DataFrame, state: DataFrame, full_refresh: bool,
                       chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Indicator rows for bars dated after each symbol's indicator mark (all bars on a full
    refresh).

    Only as many earlier bars as the longest frame needs take part; ranking them keeps no more
    than that many per symbol and task before the shuffle.
    """
    if full_refresh:
        return add_indicators(curated, chunk_rows=chunk_rows, block=MONTH[1:]).select(*INDICATOR_COLUMNS)
    fresh = mk.after_mark(curated, state, "date", "indicators").withColumn("_fresh", F.lit(True))
    latest_first = Window.partitionBy("symbol").orderBy(F.desc("bar_ts"))
    context = (
        mk.up_to_mark(curated, state, "date", "indicators")
        .withColumn("_back", F.row_number().over(latest_first))
        .where(F.col("_back") <= indicator_lookback())
        .drop("_back")
        .withColumn("_fresh", F.lit(False))
    )
    counts = curated.groupBy("symbol").agg(F.count(F.lit(1)).alias("rows"))
    out = by_length(fresh.unionByName(context), counts, lambda part, whole: add_indicators(part, chunk_rows=chunk_rows, whole=whole),
                    longest=chunk_rows)
    return out.where("_fresh").select(*INDICATOR_COLUMNS)


def months_needed(manifest: DataFrame, state: DataFrame, lookback: int) -> DataFrame:
    """Months of the curated table that new indicators depend on.

    Those are the months from each symbol's indicator mark on, and before it as many as hold
    ``lookback`` bars by the manifest's row counts; all months of symbols without a mark.
    """
    marks = mk.stage_marks(state, "indicators").select("symbol", F.trunc("mark_date", "month").alias("_mark"))
    month = F.make_date("year", "month", F.lit(1))
    before = F.when(month < F.col("_mark"), F.col("rows"))
    later = Window.partitionBy("symbol").orderBy(F.desc("year"), F.desc("month")).rowsBetween(Window.unboundedPreceding, -1)
    return (
        manifest.join(marks, "symbol", "left")
        .withColumn("_held", F.coalesce(F.sum(before).over(later), F.lit(0)))
        .where(F.col("_mark").isNull() | (month >= F.col("_mark")) | (F.col("_held") < lookback))
        .select("symbol", "year", "month")
    )


def stored_bars(spark: SparkSession, wh: Warehouse, state: DataFrame, full_refresh: bool = False) -> DataFrame:
    """Curated bars that an indicator run needs."""
    table = zones.curated_table(spark, wh)
    manifest = table.manifest()
    if manifest is None:
        return zones.empty(spark, CURATED)
    return table.read(None if full_refresh else months_needed(manifest, state, indicator_lookback()), manifest)


def indicators(spark: SparkSession, wh: Warehouse, curated: DataFrame | None = None, marks_log: DataFrame | None = None,
               symbols: Sequence[str] | None = None, full_refresh: bool = False,
               stop_before_marks: bool = False) -> DataFrame:
    """Compute indicators for new curated bars, upsert them by (symbol, bar_ts) into the
    indicator table, then set each symbol's indicator mark to the latest date written.

    Bars come from ``curated``, or from the warehouse's curated table, of which only the months
    that matter are read. A full refresh replaces everything stored of the selected symbols.
    Returns the rows this run computed.
    """
    state = current_state(spark, wh, marks_log)
    bars_in = stored_bars(spark, wh, state, full_refresh) if curated is None else curated
    scope = selected(symbols)
    if scope is not None:
        bars_in = bars_in.where(scope)
    rows = compute_indicators(bars_in, state, full_refresh)
    if not full_refresh:
        rows = stage(rows)
        if rows.isEmpty():
            return zones.empty(spark, INDICATORS)
    table = zones.indicator_table(spark, wh)
    result: dict[str, DataFrame] = {}

    def body() -> int:
        version = table.replace(rows, scope) if full_refresh else table.upsert(rows, merge_newest)
        written = table.version(version).select(*INDICATOR_COLUMNS)
        result["rows"] = written if full_refresh else rows
        if stop_before_marks:
            raise RunInterrupted("indicator run stopped after its data write")
        save_marks(spark, wh, state, result["rows"].groupBy("symbol").agg(F.max("date").alias("mark_date")), "indicators")
        return written.count()

    _timed(spark, wh, "indicator_job", "indicators", body)
    return result["rows"]


# --------------------------------------------------------------------------- query entry points


def ingest_job(spark: SparkSession, tables: str, warehouse: str | None = None) -> DataFrame:
    """Validate every delivered file and write accepted lines to a raw zone; returns that zone."""
    wh = zones.open_warehouse(spark, warehouse)
    ingest(spark, wh, src.load_batches(spark, tables), src.bar_lines(spark, tables))
    return zones.or_empty(zones.read_raw(spark, wh), RAW).select(*[f.name for f in RAW.fields])


def accepted_raw(spark: SparkSession, tables: str) -> DataFrame:
    """The raw zone's rows as ingest would write them, computed from the delivered tables."""
    return bars.accepted_raw_lines(spark, tables).withColumn("ingestion_date", F.to_date("ingestion_timestamp")) \
        .select(*[f.name for f in RAW.fields])


def clean_job(spark: SparkSession, tables: str, symbols: Sequence[str] | None = None,
              warehouse: str | None = None) -> DataFrame:
    """One incremental clean run against the delivered marks; returns the rows it upserted."""
    wh = zones.open_warehouse(spark, warehouse)
    return clean(spark, wh, accepted_raw(spark, tables), src.watermarks(spark, tables), symbols)


def concurrent_clean_jobs(spark: SparkSession, tables: str, runs: int = 4, warehouse: str | None = None) -> DataFrame:
    """Clean runs for different symbols at the same time; returns the state they leave, with each
    symbol's number of curated bars.

    If a run fails, its error is raised after the others have ended; what they wrote stays.
    """
    wh = zones.open_warehouse(spark, warehouse)
    log = src.watermarks(spark, tables)
    raw = stage(accepted_raw(spark, tables))
    group = F.pmod(F.xxhash64("symbol"), F.lit(runs))
    with ThreadPoolExecutor(runs) as pool:
        started = [pool.submit(clean, spark, wh, raw.where(group == k), log) for k in range(runs)]
    for run in started:
        run.result()
    manifest = zones.or_empty(zones.curated_table(spark, wh).manifest(), MANIFEST)
    held = manifest.groupBy("symbol").agg(F.sum("rows").alias("bars"))
    return current_state(spark, wh, log).join(held, "symbol", "left").select(
        "symbol", "stage", "mark_date", F.coalesce("bars", F.lit(0)).cast("long").alias("bars"))


def clean_full_refresh(spark: SparkSession, tables: str, symbols: Sequence[str] | None = None,
                       warehouse: str | None = None) -> DataFrame:
    """Rebuild curated prices from every accepted load, ignoring marks; returns the curated table."""
    wh = zones.open_warehouse(spark, warehouse)
    clean(spark, wh, accepted_raw(spark, tables), src.watermarks(spark, tables), symbols, full_refresh=True)
    return zones.or_empty(zones.read_curated(spark, wh), CURATED).select(*CURATED_COLUMNS)


def indicator_job(spark: SparkSession, tables: str, symbols: Sequence[str] | None = None,
                  warehouse: str | None = None) -> DataFrame:
    """One incremental indicator run over the full curated history; returns the rows written."""
    wh = zones.open_warehouse(spark, warehouse)
    curated = stage(bars.curated_bars(spark, tables))
    return indicators(spark, wh, curated, src.watermarks(spark, tables), symbols)


def indicator_full_refresh(spark: SparkSession, tables: str, symbols: Sequence[str] | None = None,
                           warehouse: str | None = None) -> DataFrame:
    """Indicators for every curated bar of the selected symbols; returns the indicator table."""
    wh = zones.open_warehouse(spark, warehouse)
    indicators(spark, wh, bars.curated_bars(spark, tables), src.watermarks(spark, tables), symbols,
               full_refresh=True)
    return zones.or_empty(zones.read_indicators(spark, wh), INDICATORS).select(*INDICATOR_COLUMNS)


def month_slice(spark: SparkSession, tables: str, symbol: str = "QZX", year: int = 2024, month: int = 12,
                warehouse: str | None = None) -> DataFrame:
    """One symbol's curated bars of one month, read from that partition only.

    Builds the symbol's curated partitions (a full refresh of that symbol) when the warehouse
    has none, then scans with literal predicates on all three partition columns.
    """
    wh = zones.open_warehouse(spark, warehouse)
    held = zones.read_curated(spark, wh)
    if held is None or held.where(F.col("symbol") == symbol).isEmpty():
        clean(spark, wh, accepted_raw(spark, tables), None, [symbol], full_refresh=True)
    return read_month(spark, wh, symbol, year, month)


def read_month(spark: SparkSession, wh: Warehouse, symbol: str, year: int, month: int) -> DataFrame:
    """Bars of one month, from the one version and year folder that hold them."""
    table = zones.curated_table(spark, wh)
    manifest = table.manifest()
    if manifest is None:
        return zones.empty(spark, CURATED)
    one = (F.col("symbol") == symbol) & (F.col("year") == year) & (F.col("month") == month)
    return table.read(manifest.where(one), manifest).where(one)


def clean_job_restart(spark: SparkSession, tables: str, warehouse: str | None = None) -> DataFrame:
    """A clean run stopped after its data write, then rerun: the curated table equals one run's."""
    wh = zones.open_warehouse(spark, warehouse)
    raw, log = stage(accepted_raw(spark, tables)), src.watermarks(spark, tables)
    try:
        clean(spark, wh, raw, log, stop_before_marks=True)
    except RunInterrupted:
        pass
    clean(spark, wh, raw, log)
    return zones.or_empty(zones.read_curated(spark, wh), CURATED).select(*CURATED_COLUMNS)


def indicator_job_restart(spark: SparkSession, tables: str, warehouse: str | None = None) -> DataFrame:
    """An indicator run stopped after its data write, then rerun: the table equals one run's."""
    wh = zones.open_warehouse(spark, warehouse)
    curated, log = stage(bars.curated_bars(spark, tables)), src.watermarks(spark, tables)
    try:
        indicators(spark, wh, curated, log, stop_before_marks=True)
    except RunInterrupted:
        pass
    indicators(spark, wh, curated, log)
    return zones.or_empty(zones.read_indicators(spark, wh), INDICATORS).select(*INDICATOR_COLUMNS)


# DuckDB statements of what the entry points above return, over the delivered tables.
INGEST_JOB_SQL = bars.BAR_PIPELINE_CTES_SQL + """
SELECT l.batch_id, l.line_no, l.symbol, l.date, l.open, l.high, l.low, l.close, l.volume, l.adj_close, l.memo,
  a.ingestion_timestamp, CAST(a.ingestion_timestamp AS DATE) AS ingestion_date
FROM bar_lines l JOIN accepted a USING (batch_id)
"""

CLEAN_FULL_REFRESH_SQL = bars.CURATED_BARS_SQL

CLEAN_JOB_SQL = bars.BAR_PIPELINE_CTES_SQL + """,
pending AS (
  SELECT l.* FROM accepted_lines l LEFT JOIN (SELECT * FROM marks WHERE stage = 'clean') m ON m.symbol = l.symbol
  WHERE m.mark_date IS NULL OR CAST(l.ingestion_timestamp AS DATE) > m.mark_date
)
SELECT symbol, bar_ts, CAST(bar_ts AS DATE) AS date, open, high, low, close, volume, adj_close, memo,
  ingestion_timestamp, CAST(ingestion_timestamp AS DATE) AS ingestion_date,
  CAST(year(bar_ts) AS INTEGER) AS year, CAST(month(bar_ts) AS INTEGER) AS month
FROM (
  SELECT *, row_number() OVER (PARTITION BY symbol, bar_ts ORDER BY ingestion_timestamp DESC, batch_id DESC, line_no DESC) AS rn
  FROM pending WHERE bar_ts IS NOT NULL
) WHERE rn = 1
"""

INDICATOR_FULL_REFRESH_SQL = bars.INDICATOR_BARS_SQL

INDICATOR_JOB_SQL = bars.BAR_PIPELINE_CTES_SQL + """
SELECT i.symbol, i.bar_ts, i.date, i.open, i.high, i.low, i.close, i.volume, i.adj_close, i.memo,
  i.ingestion_timestamp, i.ingestion_date, i.year, i.month, i.daily_return, i.ma_7, i.ma_14, i.ma_30, i.volatility_14
FROM indicators i LEFT JOIN (SELECT * FROM marks WHERE stage = 'indicators') m ON m.symbol = i.symbol
WHERE m.mark_date IS NULL OR i.date > m.mark_date
"""

MONTH_SLICE_SQL = bars.CURATED_BARS_SQL.rstrip() + """
WHERE symbol = 'QZX' AND year = 2024 AND month = 12
"""
