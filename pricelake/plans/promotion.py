"""Choosing the model that serves each symbol.

New and registered models are judged on the same latest bars, which none of the new ones was
trained on. The most accurate becomes the symbol's served version; the others stay registered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricelake.functions.model import linear_score, sigmoid
from pricelake.operators import features as feat
from pricelake.plans import models
from pricelake.schemas import FEATURES, MODELS
from pricelake.session import materialize
from pricelake.sources import snapshots, zones
from pricelake.sources import tables as src

# The served version of each symbol; ``model_symbol`` is NULL if that model is for all symbols.
SERVED = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("model_version", T.StringType()),
    T.StructField("model_symbol", T.StringType()),
    T.StructField("promoted_at", T.TimestampNTZType()),
])


def judge(test: DataFrame, candidates: DataFrame) -> DataFrame:
    """Every candidate's accuracy on the test rows of each symbol that it applies to.

    ``candidates`` has the registry's columns and ``is_new``. Output: ``symbol, model_version,
    model_symbol, saved_at, is_new, n_test, accuracy``.
    """
    model = F.struct("model_version", F.col("symbol").alias("model_symbol"), "saved_at", "is_new", "intercept", "weights", "features")
    listed = candidates.select("symbol", model.alias("model"))
    own = listed.where(F.col("symbol").isNotNull()).groupBy("symbol").agg(F.collect_list("model").alias("own"))
    pooled = listed.where(F.col("symbol").isNull()).agg(F.collect_list("model").alias("pooled"))
    # One row holds the models for all symbols, so this join adds no rows.
    paired = (
        test.join(own, "symbol", "left").join(pooled)
        .select("symbol", "label", *FEATURES, F.explode(F.concat(F.coalesce("own", F.array()), "pooled")).alias("m"))
    )
    predicted = (sigmoid(linear_score("m.weights", "m.features", "m.intercept")) > 0.5).cast("int")
    return (
        paired.withColumn("_ok", predicted == F.col("label"))
        .groupBy("symbol", "m.model_version", "m.model_symbol", "m.saved_at", "m.is_new")
        .agg(F.count(F.lit(1)).cast("int").alias("n_test"), (F.count_if("_ok") / F.count(F.lit(1))).alias("accuracy"))
    )


def best_models(judged: DataFrame) -> DataFrame:
    """Each symbol's most accurate candidate, with the number of candidates.

    Of equally accurate models a registered one stays ahead of a new one, then the one saved last,
    then the greatest version.
    """
    place = F.struct("accuracy", ~F.col("is_new"), "saved_at", "model_version", F.col("model_symbol").isNotNull())
    winner = F.struct("model_version", "model_symbol", "accuracy", "n_test", "is_new")
    return judged.groupBy("symbol").agg(F.max_by(winner, place).alias("w"), F.count(F.lit(1)).cast("int").alias("candidates")) \
        .select("symbol", "w.*", "candidates")


def record_served(spark: SparkSession, wh: zones.Warehouse, winners: DataFrame) -> None:
    """Point the symbols of ``winners`` to their new served version; other symbols keep theirs."""
    now = F.lit(models.utc_now()).cast("timestamp_ntz")
    new = winners.select("symbol", "model_version", "model_symbol", now.alias("promoted_at"))

    def change(_: int, old: DataFrame | None) -> DataFrame:
        return new if old is None else old.join(new.select("symbol"), "symbol", "left_anti").unionByName(new)

    snapshots.update(spark, wh.served, SERVED, change)


def served_models(spark: SparkSession, wh: zones.Warehouse) -> DataFrame:
    """The registry row that serves each symbol, under that symbol's name."""
    served = zones.or_empty(snapshots.read_latest(spark, wh.served, SERVED), SERVED)
    registry = zones.or_empty(snapshots.read_latest(spark, wh.models, MODELS), MODELS).withColumnRenamed("symbol", "_of")
    same = F.col("_of").eqNullSafe(F.col("model_symbol"))
    return served.join(registry, "model_version").where(same).select(*MODELS.names)


def promote(spark: SparkSession, wh: zones.Warehouse, window: DataFrame, registered: DataFrame,
            model_version: str) -> DataFrame:
    """Train a model per symbol on the earlier rows of ``window`` (labelled rows), register it, judge it
    against ``registered`` on the latest rows, and make the winner the served version. A window is small
    enough for one task.

    Symbols whose new fit fails are still judged with the registered models that apply to them.
    """
    window = materialize(window)
    fits = models.train_models(window, model_version, by_time=True).where(F.col("status") == "ok")
    new = materialize(fits.withColumn("saved_at", F.lit(models.utc_now()).cast("timestamp_ntz")).select(*MODELS.names))
    models.register_models(spark, wh.models, new)
    candidates = registered.select(*MODELS.names, F.lit(False).alias("is_new")).unionByName(new.withColumn("is_new", F.lit(True)))
    winners = materialize(best_models(judge(feat.latest_share(window, models.TEST_SHARE, whole=True), candidates)))
    record_served(spark, wh, winners)
    return winners


def promote_models(spark: SparkSession, tables: str, model_version: str = "v1t", n: int = models.TRAINING_ROWS,
                   warehouse: str | None = None) -> DataFrame:
    """Judge each symbol's newly trained model against the delivered ones and promote the most accurate.

    The delivered models join the warehouse's registry first, so the served version is always found there.
    """
    wh = zones.open_warehouse(spark, warehouse)
    delivered = src.models(spark, tables)
    models.register_models(spark, wh.models, delivered)
    window = models.training_window(spark, tables, n)
    return promote(spark, wh, window, delivered, model_version).select(
        "symbol", "model_version", "accuracy", "n_test", "candidates", "is_new")
