"""Moving old loads from the raw zone to an archive.

A move is a copy that is checked first and then listed in a ledger of archived files. From that
moment the raw zone's readers leave these files out and the archive's readers find them, so every
line is in exactly one of the two, also while a move runs or after it was stopped. A stopped move
leaves a copy that no reader opens. Lines in the raw folder that the ledger has taken over are
never deleted here; the storage's own clean-up may take them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelake.operators import marks as mk
from pricelake.plans import bars, jobs
from pricelake.schemas import RAW
from pricelake.session import stage
from pricelake.sources import snapshots, zones
from pricelake.sources import tables as src

KEEP_DAYS = 365


class CopyDiffers(RuntimeError):
    """The archive copy does not hold the same lines as the raw zone; nothing was moved."""


def old_loads(raw: DataFrame, marks: DataFrame, keep_days: int = KEEP_DAYS) -> DataFrame:
    """(batch_id, symbol, ingestion_date, lines) of files that may leave the raw zone.

    Those were loaded more than ``keep_days`` days before the newest load, and cleaning has passed
    them: their symbol's clean mark is not before their load date. Symbols without a mark keep all.
    """
    loads = raw.groupBy("batch_id", "symbol", "ingestion_date").agg(F.count(F.lit(1)).alias("lines"))
    newest = raw.agg(F.max("ingestion_date")).first()[0]
    aged = loads.where(F.col("ingestion_date") < F.date_sub(F.lit(newest).cast("date"), keep_days))
    return mk.up_to_mark(aged, marks, "ingestion_date", "clean").select("batch_id", "symbol", "ingestion_date", "lines")


def _content(rows: DataFrame) -> tuple:
    """Number of lines and an order-independent sum over all their values."""
    value = F.xxhash64(*[F.coalesce(F.col(c).cast("string"), F.lit("\0")) for c in RAW.names])
    return tuple(rows.agg(F.count(F.lit(1)), F.sum(value.cast("decimal(38,0)"))).first())


def archive(spark: SparkSession, wh: zones.Warehouse, marks: DataFrame, keep_days: int = KEEP_DAYS) -> DataFrame:
    """Move old loads out of the raw zone; returns one row per moved file, none if there are none.

    Of two moves at the same time, the later one leaves out what the earlier one has listed.
    """
    raw = zones.read_raw(spark, wh)
    if raw is None:
        return zones.empty(spark, zones.ARCHIVED)
    run = uuid.uuid4().hex
    chosen = stage(old_loads(raw, marks, keep_days).withColumn("run", F.lit(run)).select(*zones.ARCHIVED.names))
    if chosen.isEmpty():
        return chosen
    # The dates are known by now, so that only their folders are read.
    first, last = chosen.agg(F.min("ingestion_date"), F.max("ingestion_date")).first()
    aged = raw.where(F.col("ingestion_date").between(first, last))
    moving = aged.join(chosen.select(*zones.FILE), zones.FILE, "left_semi").select(*RAW.names)
    copy = f"{wh.archive}/run={run}"
    zones.append_partitions(moving, copy)
    if _content(spark.read.schema(RAW).parquet(copy)) != _content(moving):
        raise CopyDiffers(f"the copy in {copy} differs from the raw zone")

    def change(_: int, old: DataFrame | None) -> DataFrame:
        return chosen if old is None else old.unionByName(chosen.join(old.select(*zones.FILE), zones.FILE, "left_anti").select(*zones.ARCHIVED.names))

    return snapshots.update(spark, wh.archived, zones.ARCHIVED, change).where(F.col("run") == run)


def archive_old_loads(spark: SparkSession, tables: str, keep_days: int = KEEP_DAYS, warehouse: str | None = None) -> DataFrame:
    """Ingest the delivered files, then archive old loads that cleaning has processed; returns the
    archived files and lines per symbol and load day."""
    wh = zones.open_warehouse(spark, warehouse)
    jobs.ingest(spark, wh, src.load_batches(spark, tables), src.bar_lines(spark, tables))
    moved = archive(spark, wh, jobs.current_state(spark, wh, src.watermarks(spark, tables)), keep_days)
    return moved.groupBy("symbol", "ingestion_date").agg(F.count(F.lit(1)).alias("files"), F.sum("lines").alias("lines"))


# DuckDB statement of what archive_old_loads returns, over the delivered tables.
ARCHIVE_OLD_LOADS_SQL = bars.BAR_PIPELINE_CTES_SQL + f""",
loads AS (
  SELECT l.symbol, l.batch_id, CAST(a.ingestion_timestamp AS DATE) AS ingestion_date
  FROM bar_lines l JOIN accepted a USING (batch_id)
)
SELECT l.symbol, l.ingestion_date, count(DISTINCT l.batch_id) AS files, count(*) AS lines
FROM loads l JOIN marks m ON m.symbol = l.symbol AND m.stage = 'clean'
WHERE l.ingestion_date < (SELECT max(ingestion_date) FROM loads) - {KEEP_DAYS} AND l.ingestion_date <= m.mark_date
GROUP BY 1, 2
"""
