"""Small tables kept as a series of complete snapshots (job state, model registry, manifests).

A snapshot is written to a folder of its own and then renamed to the next free number, which
publishes it in one step.  Readers use the highest number.  A write that dies part way is never
read, nothing is rewritten in place, and of two runs that change the same table at the same time
the later one notices and applies its change to what the earlier one wrote.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def latest_number(spark: SparkSession, root: str) -> int:
    """Number of the newest snapshot under ``root``; 0 if there is none."""
    fs, p = _fs(spark, root)
    if not fs.exists(p):
        return 0
    names = [s.getPath().getName() for s in fs.listStatus(p)]
    return max((int(n.removeprefix("snapshot=")) for n in names if n.startswith("snapshot=")), default=0)


def read_number(spark: SparkSession, root: str, number: int, schema: StructType) -> DataFrame | None:
    return spark.read.schema(schema).parquet(_path(root, number)) if number else None


def read_latest(spark: SparkSession, root: str, schema: StructType) -> DataFrame | None:
    return read_number(spark, root, latest_number(spark, root), schema)


def update(spark: SparkSession, root: str, schema: StructType,
           change: Callable[[int, DataFrame | None], DataFrame]) -> DataFrame:
    """Publish ``change(number, rows)`` of the newest snapshot as the next one and return it.

    If another run publishes first, ``change`` is applied again, to that run's snapshot.
    """
    while True:
        number = latest_number(spark, root)
        pending = f"_pending-{uuid.uuid4().hex}"
        change(number, read_number(spark, root, number, schema)).write.parquet(f"{root.rstrip('/')}/{pending}")
        if _publish(spark, root, pending, number + 1):
            return read_number(spark, root, number + 1, schema)


def _path(root: str, number: int) -> str:
    return f"{root.rstrip('/')}/snapshot={number:012d}"


def _publish(spark: SparkSession, root: str, pending: str, number: int) -> bool:
    """Rename a finished folder to a snapshot's name, unless that is taken.

    A folder renamed to an existing one lands inside it, under its own name, which readers skip.
    """
    fs, source = _fs(spark, f"{root.rstrip('/')}/{pending}")
    target = _fs(spark, _path(root, number))[1]
    inside = _fs(spark, f"{_path(root, number)}/{pending}")[1]
    renamed = fs.rename(source, target)
    if renamed and not fs.exists(inside):
        return True
    if not fs.exists(target):
        raise OSError(f"cannot rename {source} to {target}")
    for own in (inside, source):
        if fs.exists(own):
            fs.delete(own, True)
    return False


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))
