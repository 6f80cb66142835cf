"""Requests per model version in one-minute windows of ``sent_at``, as a stream.

Lateness is judged row by row in order of arrival: a request is ignored if it was sent more than
the allowed lateness before the newest one received earlier. A window is emitted once no request
can join it any more. Between micro-batches only the requests of open windows and the newest
``sent_at`` are kept, so a request id counts once while its window is open; one that is sent anew
after that, with a later ``sent_at``, can count again. Every micro-batch replaces its own partition of all three tables, so one
that is repeated after a failure leaves the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

LATENESS = "10 minutes"
COUNTS = "window_start timestamp_ntz, model_version string, requests bigint, batch bigint"
OPEN = "request_id bigint, window_start timestamp_ntz, model_version string, batch bigint"
NEWEST = "newest timestamp_ntz, batch bigint"
# The partition of the windows that are emitted when the input has ended.
_END = -1


def on_time(requests: DataFrame, newest=None, lateness: str = LATENESS) -> DataFrame:
    """The requests that were not late when they arrived, with their ``arrival``.

    ``newest`` is the greatest ``sent_at`` received before them. The running maximum is taken per
    minute of arrival and carried over from minute to minute. Rows without ``sent_at`` belong to
    no window and are left out.
    """
    rows = requests.where("sent_at IS NOT NULL").withColumn("arrival", F.coalesce("received_at", "sent_at"))
    rows = rows.withColumn("_minute", F.date_trunc("minute", "arrival"))
    before = lambda window: window.rowsBetween(Window.unboundedPreceding, -1)
    minutes = rows.groupBy("_minute").agg(F.max("sent_at").alias("_m")).select(
        "_minute", F.max("_m").over(before(Window.orderBy("_minute"))).alias("_earlier"))
    within = F.max("sent_at").over(before(Window.partitionBy("_minute").orderBy("arrival", "request_id")))
    seen = F.greatest("_earlier", "_within", F.lit(newest).cast("timestamp_ntz"))
    late = F.col("sent_at") < seen - F.expr(f"INTERVAL {lateness}")
    return rows.withColumn("_within", within).join(minutes, "_minute").where(~F.coalesce(late, F.lit(False))).select(
        *requests.columns, "arrival")


def _replace(rows: DataFrame, path: str, batch: int) -> None:
    (rows.withColumn("batch", F.lit(batch).cast("long")).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("batch").parquet(path))


def _counts(accepted: DataFrame) -> DataFrame:
    return accepted.groupBy("window_start", "model_version").agg(F.count(F.lit(1)).alias("requests"))


def count_batch(requests: DataFrame, batch: int, sink: str, state: str, lateness: str = LATENESS) -> None:
    """Count one micro-batch on top of the state that the one before it left."""
    spark = requests.sparkSession
    newest, held = None, None
    if batch:
        newest = spark.read.schema(NEWEST).parquet(f"{state}/newest").where(F.col("batch") == batch - 1).first()["newest"]
        held = spark.read.schema(OPEN).parquet(f"{state}/open").where(F.col("batch") == batch - 1).drop("batch")
    first = F.min(F.struct("arrival", "sent_at", "model_version"))
    accepted = on_time(requests, newest, lateness).groupBy("request_id").agg(first.alias("f")).select(
        "request_id", F.date_trunc("minute", "f.sent_at").cast("timestamp_ntz").alias("window_start"), "f.model_version")
    if held is not None:
        known = held.select(F.col("request_id").alias("_id"))
        accepted = accepted.join(known, F.col("request_id").eqNullSafe(F.col("_id")), "left_anti").unionByName(held)
    latest = requests.agg(F.max("sent_at")).first()[0]
    newest = max((t for t in (newest, latest) if t is not None), default=None)
    closed = F.coalesce(
        F.col("window_start") + F.expr(f"INTERVAL 1 minute + INTERVAL {lateness}") <= F.lit(newest).cast("timestamp_ntz"),
        F.lit(False))
    _replace(_counts(accepted.where(closed)), sink, batch)
    _replace(accepted.where(~closed), f"{state}/open", batch)
    _replace(spark.createDataFrame([(newest,)], "newest timestamp_ntz"), f"{state}/newest", batch)


def request_volume_stream(requests: DataFrame, sink: str, state: str, checkpoint: str, lateness: str = LATENESS,
                          available_now: bool = True) -> StreamingQuery:
    """Start the count; ``requests`` is a stream whose micro-batches follow the order of arrival."""
    writer = requests.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        lambda rows, batch: count_batch(rows, batch, sink, state, lateness))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def close_windows(spark: SparkSession, sink: str, state: str) -> None:
    """Emit the windows that are still open. Call it once the input has ended for good."""
    last = spark.read.schema(NEWEST).parquet(f"{state}/newest").agg(F.max("batch")).first()[0]
    _replace(_counts(spark.read.schema(OPEN).parquet(f"{state}/open").where(F.col("batch") == last)), sink, _END)


def read_counts(spark: SparkSession, sink: str) -> DataFrame:
    """The windows emitted so far: window_start, model_version and requests."""
    return spark.read.schema(COUNTS).parquet(sink).drop("batch")
