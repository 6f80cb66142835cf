"""The zones a pipeline run keeps under one warehouse folder, and their readers and writers.

- ``raw``: accepted lines as delivered, partitioned by month of ``ingestion_date`` and group of ``symbol``
- ``quarantine``: rejected files with their first failing rule; ``quarantine_lines``: lines
  set aside by the clean job because their date does not parse
- ``archive``: copies of old loads that left the raw zone, one folder per move; ``archived``: snapshots
  of the ledger that says which files they are
- ``curated`` and ``indicators``: typed bars, replaced by the month of a symbol (see ``versions``)
- ``state``: snapshots of the job marks; ``models``: snapshots of the model registry;
  ``served``: snapshots of the version that serves each symbol
- ``metrics``: one row per job run; ``predictions``: scored requests
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricelake.schemas import CURATED, INDICATORS, MARKS, RAW
from pricelake.session import new_run_dir
from pricelake.sources import snapshots
from pricelake.sources.versions import BarTable

# Folders of loaded lines: each month has this many groups of symbols.
SYMBOL_GROUPS = 8

# What tells one file's lines in the raw zone from another's.
FILE = ["batch_id", "symbol"]

# One row per archived file; ``run`` names the move whose folder holds its lines.
ARCHIVED = T.StructType([
    T.StructField("batch_id", T.LongType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("ingestion_date", T.DateType()),
    T.StructField("lines", T.LongType()),
    T.StructField("run", T.StringType()),
])


@dataclass(frozen=True)
class Warehouse:
    root: str

    def path(self, zone: str) -> str:
        return f"{self.root.rstrip('/')}/{zone}"

    @property
    def raw(self) -> str:
        return self.path("raw")

    @property
    def curated(self) -> str:
        return self.path("curated")

    @property
    def indicators(self) -> str:
        return self.path("indicators")

    @property
    def state(self) -> str:
        return self.path("state")

    @property
    def models(self) -> str:
        return self.path("models")

    @property
    def served(self) -> str:
        return self.path("served")

    @property
    def archive(self) -> str:
        return self.path("archive")

    @property
    def archived(self) -> str:
        return self.path("archived")

    @property
    def metrics(self) -> str:
        return self.path("metrics")

    @property
    def quarantine(self) -> str:
        return self.path("quarantine")

    @property
    def quarantine_lines(self) -> str:
        return self.path("quarantine_lines")

    @property
    def predictions(self) -> str:
        return self.path("predictions")


def open_warehouse(spark: SparkSession, root: str | None = None) -> Warehouse:
    """A warehouse at ``root``, or a new one under the session's checkpoint folder."""
    return Warehouse(root or new_run_dir(spark, "warehouse"))


def read_if_exists(spark: SparkSession, path: str, schema) -> DataFrame | None:
    if not snapshots.path_exists(spark, path):
        return None
    # Partition columns come back last from a partitioned folder; restore the schema's order.
    return spark.read.schema(schema).parquet(path).select(*[f.name for f in schema.fields])


def read_raw(spark: SparkSession, wh: Warehouse) -> DataFrame | None:
    """The raw zone without the files that were archived."""
    raw, archived = read_if_exists(spark, wh.raw, RAW), snapshots.read_latest(spark, wh.archived, ARCHIVED)
    if raw is None or archived is None:
        return raw
    return raw.join(archived.select(*FILE), FILE, "left_anti").select(*RAW.names)


def read_archive(spark: SparkSession, wh: Warehouse) -> DataFrame | None:
    """Lines of archived files, each from the move that the ledger names for it."""
    archived = snapshots.read_latest(spark, wh.archived, ARCHIVED)
    if archived is None:
        return None
    schema = T.StructType([*RAW.fields, T.StructField("run", T.StringType())])
    copies = spark.read.schema(schema).parquet(wh.archive)
    return copies.join(archived.select(*FILE, "run"), [*FILE, "run"], "left_semi").select(*RAW.names)


def read_loads(spark: SparkSession, wh: Warehouse) -> DataFrame | None:
    """All lines ever ingested, archived or not: the input of a full refresh."""
    raw, archive = read_raw(spark, wh), read_archive(spark, wh)
    return raw if archive is None else archive if raw is None else raw.unionByName(archive)


def curated_table(spark: SparkSession, wh: Warehouse) -> BarTable:
    return BarTable(spark, wh.curated, CURATED)


def indicator_table(spark: SparkSession, wh: Warehouse) -> BarTable:
    return BarTable(spark, wh.indicators, INDICATORS)


def read_curated(spark: SparkSession, wh: Warehouse) -> DataFrame | None:
    return curated_table(spark, wh).read()


def read_indicators(spark: SparkSession, wh: Warehouse) -> DataFrame | None:
    return indicator_table(spark, wh).read()


def or_empty(df: DataFrame | None, schema) -> DataFrame:
    """``df``, or an empty table when nothing was ever written."""
    return empty(SparkSession.active(), schema) if df is None else df


def empty(spark: SparkSession, schema) -> DataFrame:
    return spark.createDataFrame([], schema)


def read_marks(spark: SparkSession, wh: Warehouse) -> DataFrame | None:
    """The newest complete marks snapshot, or None when the warehouse has none yet."""
    return snapshots.read_latest(spark, wh.state, MARKS)


def append(df: DataFrame, path: str) -> None:
    """Add rows to a log-like table, in a folder of the run's own: runs at the same time don't meet."""
    df.write.parquet(f"{path}/run={uuid.uuid4().hex}")


def append_partitions(df: DataFrame, path: str) -> None:
    """Add loaded lines to folders by month of ``ingestion_date`` and group of ``symbol``.

    A folder for every symbol and load day would hold a few dozen lines. Inside a folder lines are
    sorted by both, so the files' statistics tell which symbols and days they hold.
    """
    folders = {"ingestion_month": F.trunc("ingestion_date", "month"), "symbol_group": F.pmod(F.xxhash64("symbol"), F.lit(SYMBOL_GROUPS))}
    (df.withColumns(folders).hint("rebalance", *folders).sortWithinPartitions(*folders, "symbol", "ingestion_date")
     .write.mode("append").partitionBy(*folders).parquet(path))
