"""Where jobs keep their scratch and output tables.

Jobs that materialise intermediate results (to cut lineage, or to stage rows before they
replace a table they were read from) write them under the folder the cluster names in
``spark.checkpoint.dir``.  That folder is shared by all executors, so a lost executor never
takes staged data with it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder.

    A local session that names none gets one beside its warehouse folder. On a cluster that folder
    may not be shared, so the setting is required there.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root and not sc.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"
        sc.setCheckpointDir(root)
    elif not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder under the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/pricelake/{label}-{uuid.uuid4().hex[:12]}"


def materialize(df, eager: bool = True):
    """Cut ``df``'s lineage with a reliable checkpoint in the shared checkpoint folder.

    Used where a result is read by several later jobs (iterative fits, splits), so a lost
    executor costs a re-read of the checkpoint rather than a recomputation of the whole plan.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=eager)


def stage(df):
    """Write ``df`` to a new folder under the checkpoint root and read it back.

    For a small table derived from a large one: a checkpoint keeps the large one's estimated size; files
    have their own, so that Spark broadcasts the small table in joins instead of shuffling the other side.
    Also for large ones: columns take a fraction of a checkpoint's space, and only those needed are read.
    """
    path = new_run_dir(df.sparkSession, "staged")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
