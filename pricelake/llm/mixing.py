"""Mix sources of a corpus to target weights, measured in words.

Every source gets a word budget. Its documents are put in a hash-random order, and whole passes
over the source plus a last partial pass are taken until the budget is used up exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricelake.llm.running import running_starts
from pricelake.llm.tables import read, word_count
from pricelake.session import materialize

MAX_EPOCHS = 3
WEIGHTS = (1, 2, 3)


def source_budgets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """One row per source: its place, ``source_size`` and ``target`` words.

    ``sizes`` has a row (source, size) per document. Sources in code point order, null last, take
    the weights in turn and share the size of the whole corpus. No target exceeds ``max_epochs``
    times the source's size; what is cut off goes to the other sources by weight. With sources in
    order of size per weight, the common share per weight is the largest of the shares that
    remain after filling the smaller ones.
    """
    name_order = Window.orderBy(F.col("source").isNull(), "source")
    fill_order = Window.orderBy(F.col("cap") / F.col("weight"), "place")
    turn = F.element_at(F.array(*map(F.lit, weights)), (F.col("place") % len(weights) + 1).cast("int"))
    filled = F.coalesce(F.sum("cap").over(fill_order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    open_weight = F.sum("weight").over(fill_order.rowsBetween(0, Window.unboundedFollowing))
    everything = Window.partitionBy(F.lit(0))
    return (
        sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("place", F.row_number().over(name_order) - 1)
        .withColumn("weight", turn)
        .withColumn("cap", max_epochs * F.col("source_size"))
        .withColumn("share", (F.sum("source_size").over(everything) - filled) / open_weight)
        .withColumn("share", F.max("share").over(everything))
        .select(
            "source",
            "place",
            "source_size",
            F.least(F.col("cap").cast("double"), F.col("share") * F.col("weight")).alias("target"),
        )
    )


def mix(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """What the mix takes of each document.

    ``docs`` has doc_id, source and size. The result adds ``source_size``, ``target``, ``taken``
    (words, repeats counted; they add up to the source's rounded target) and ``copies`` (whole
    documents: the document at the cut counts if at least half of it lies inside). The order
    depends on id and size alone, so reruns agree. Documents without words take nothing; a source
    without any words keeps each document once. An empty table gives an empty result.
    """
    budgets = source_budgets(docs.select("source", "size"), weights, max_epochs)
    placed = docs.withColumn("_key", F.xxhash64("doc_id", "size")).join(
        F.broadcast(budgets) if budgets.count() <= 1_000_000 else budgets,
        docs["source"].eqNullSafe(budgets["source"]),
    ).drop(budgets["source"])
    started = running_starts(placed, "place", "_key", "size", "_start")
    budget = F.round("target").cast("long")
    whole = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(1)
    rest = budget - whole * F.col("source_size")
    size, start = F.col("size"), F.col("_start")
    partial = F.greatest(F.lit(0), F.least(size, rest - start))
    return (
        started.withColumn("taken", whole * size + partial)
        .withColumn("copies", (whole + (2 * start + size < 2 * rest).cast("int")).cast("int"))
        .drop("_key", "_start", "place")
    )


def mix_documents(docs: DataFrame) -> DataFrame:
    """The mixed corpus itself: whole documents, each repeated as often as the mix takes it.

    Columns other than doc_id, text and source are carried along under any name.
    """
    sized = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), F.struct("*").alias("_row"))
    return mix(sized).select(F.explode(F.array_repeat("_row", F.col("copies"))).alias("_row")).select("_row.*")


def mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words taken of every document when the sources weigh 1, 2, 3, repeating."""
    docs = read(spark, tables_dir, "documents")
    sized = materialize(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")))
    return mix(sized).select("doc_id", "size", "source_size", "target", "taken")
