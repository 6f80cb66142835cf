"""Continuous scoring of requests, each request answered once across retries and restarts.

Each micro-batch keeps the earliest arrival of every request id, drops ids already in the
prediction table (looking only at the prediction partitions of the batch's request dates,
since a retry repeats its ``sent_at``), scores the rest and appends them.  Replaying a
micro-batch after a restart therefore writes nothing twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pricelake.plans.models import first_requests, score_requests
from pricelake.sources import snapshots

PREDICTION_COLUMNS = ["request_id", "model_version", "probability", "prediction", "status", "received_at"]


def answer_batch(batch: DataFrame, models: DataFrame, predictions: str) -> None:
    spark = batch.sparkSession
    firsts = first_requests(batch).withColumn("sent_date", F.to_date("sent_at"))
    dates = [r[0] for r in firsts.select("sent_date").distinct().collect()]
    if not dates:
        return
    if snapshots.path_exists(spark, predictions):
        answered = (spark.read.parquet(predictions).where(F.col("sent_date").isin(dates))
                    .select("request_id"))
        firsts = firsts.join(answered, "request_id", "left_anti")
    scored = score_requests(firsts, models).join(firsts.select("request_id", "sent_date"), "request_id")
    scored.write.mode("append").partitionBy("sent_date").parquet(predictions)


def score_stream(requests: DataFrame, models: DataFrame, predictions: str, checkpoint: str,
                 available_now: bool = True) -> StreamingQuery:
    """Start scoring the streaming ``requests`` with the fixed ``models`` table."""
    if models.isEmpty():
        raise ValueError("the model table is empty")
    writer = (requests.writeStream
              .foreachBatch(lambda df, epoch: answer_batch(df, models, predictions))
              .option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_predictions(spark: SparkSession, predictions: str) -> DataFrame:
    return spark.read.parquet(predictions).select(*PREDICTION_COLUMNS)
