"""Continuous ingestion of delivered files.

Each micro-batch of lines is validated file by file (a file's lines arrive together), accepted
lines are appended to the raw zone and rejected files to the quarantine.  Lines already in the
raw zone partitions of the batch's load days are skipped, so a micro-batch replayed after a
restart adds nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pricelake.operators import curate as cur
from pricelake.operators import validate as val
from pricelake.schemas import LOAD_BATCHES, RAW
from pricelake.sources import snapshots, zones
from pricelake.sources.zones import Warehouse


def ingest_batch(lines: DataFrame, batches_path: str, wh: Warehouse) -> None:
    spark = lines.sparkSession
    batches = spark.read.schema(LOAD_BATCHES).parquet(batches_path).join(
        lines.select("batch_id").distinct(), "batch_id", "left_semi")
    typed = cur.type_lines(lines).select("batch_id", "open", "high", "low", "close", "volume")
    verdicts = val.with_verdict(val.batch_rule_counts(batches, typed)).cache()
    rejected = verdicts.where(~F.col("accepted")).select(
        "batch_id", "symbol", "source", "file_path", "ingestion_timestamp", "rule", "violations")
    if snapshots.path_exists(spark, wh.quarantine):
        rejected = rejected.join(spark.read.parquet(wh.quarantine).select("batch_id"), "batch_id", "left_anti")
    zones.append(rejected, wh.quarantine)
    accepted = verdicts.where(F.col("accepted")).select("batch_id", "ingestion_timestamp")
    accepted = accepted.withColumn("ingestion_date", F.to_date("ingestion_timestamp"))
    out = lines.join(accepted, "batch_id")
    days = [r[0] for r in accepted.select("ingestion_date").distinct().collect()]
    if days and snapshots.path_exists(spark, wh.raw):
        seen = zones.read_loads(spark, wh).where(F.col("ingestion_date").isin(days)).select("batch_id", "line_no")
        out = out.join(seen, ["batch_id", "line_no"], "left_anti")
    zones.append_partitions(out.select(*[f.name for f in RAW.fields]), wh.raw)
    verdicts.unpersist()


def ingest_stream(lines: DataFrame, batches_path: str, wh: Warehouse, checkpoint: str,
                  available_now: bool = True) -> StreamingQuery:
    """Start ingesting the streaming ``lines``; file metadata is read from ``batches_path``,
    where a file's row lands no later than its lines."""
    writer = (lines.writeStream.foreachBatch(lambda df, epoch: ingest_batch(df, batches_path, wh))
              .option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
