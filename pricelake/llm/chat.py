"""Format logged conversations for training, once each.

Chat services log a conversation anew after every turn, so most logged conversations are the
beginning of a longer one. Only those that no other continues are rendered. All of it runs as
column expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricelake.llm.tables import read
from pricelake.session import materialize

PART_TURNS = 1024


def _print(c: Column) -> Column:
    """A hash that can be summed without overflow."""
    return F.sum(c.cast("decimal(20,0)"))


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """The conv_id of every conversation that is no beginning and no repetition of another.

    The hashes of (turn, role, text) summed up to a turn identify the conversation so far. A
    conversation whose full sum occurs before the end of another is dropped; of equal ones the
    smallest conv_id stays. Sums run over blocks of 1024 turns with an offset for each block, so a
    very long conversation is shared by many tasks. Rows without a conv_id form one conversation.
    A turn logged twice, with equal conv_id, turn, role and text, counts once.
    """
    hashed = turns.select(
        F.coalesce("conv_id", F.lit(-1)).alias("conv"), "turn", F.xxhash64("turn", "role", "text").alias("h")
    ).withColumn("block", F.coalesce(F.floor(F.col("turn") / PART_TURNS), F.lit(-1)))
    hashed = materialize(hashed.distinct())
    block = hashed.groupBy("conv", "block").agg(_print(F.col("h")).alias("s"), F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("conv").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = block.select(
        "conv", "block", *[F.coalesce(F.sum(c).over(before), F.lit(0)).alias(f"{c}_before") for c in ("s", "n")]
    )
    inside = Window.partitionBy("conv", "block").orderBy("turn", "h").rowsBetween(Window.unboundedPreceding, 0)
    rolling = hashed.join(offsets, ["conv", "block"]).select(
        "conv",
        (F.col("s_before") + _print(F.col("h")).over(inside)).cast("decimal(38,0)").alias("print"),
        (F.col("n_before") + F.count(F.lit(1)).over(inside)).alias("length"),
    )
    whole = block.groupBy("conv").agg(F.sum("s").cast("decimal(38,0)").alias("print"), F.sum("n").alias("length"))
    ends = whole.select("conv", F.col("length").alias("end"))
    begun = rolling.join(ends, "conv").where("length < end").select("print", "length").distinct()
    first = whole.groupBy("print", "length").agg(F.min("conv").alias("conv"))
    return first.join(begun, ["print", "length"], "left_anti").select(
        F.when(F.col("conv") != -1, F.col("conv")).alias("conv_id")
    )


def render(turns: DataFrame) -> DataFrame:
    """One text per conversation: conv_id, part, n_turns, text.

    Turns follow in order of turn, role and text, each as ``<|role|>``, a line break, its text,
    ``<|end|>`` and a line break. ``<|`` inside a text is broken up, so texts cannot fake a turn. A
    null role is written as unknown, a null text as empty. Every 1024 turns begin a new part. A turn
    logged twice, with equal conv_id, turn, role and text, is written once.
    """
    clean = lambda c, instead: F.replace(F.coalesce(c, F.lit(instead)), F.lit("<|"), F.lit("< |"))
    written = F.concat(
        F.lit("<|"), clean(F.col("role"), "unknown"), F.lit("|>\n"), clean(F.col("text"), ""), F.lit("<|end|>\n")
    )
    part = F.greatest(F.coalesce(F.floor(F.col("turn") / PART_TURNS), F.lit(0)), F.lit(0)).alias("part")
    row = F.struct(F.col("turn").isNull().alias("last"), "turn", written.alias("written"))
    return (
        turns.select("conv_id", "turn", "role", "text")
        .distinct()
        .select("conv_id", part, row.alias("row"))
        .groupBy("conv_id", "part")
        .agg(F.sort_array(F.collect_list("row")).alias("rows"))
        .select("conv_id", "part", F.size("rows").alias("n_turns"), F.array_join("rows.written", "").alias("text"))
    )


def chat_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The formatted text of every logged conversation that no other one continues or repeats."""
    turns = read(spark, tables_dir, "conversations").select("conv_id", "turn", "role", "text")
    whole = maximal_conversations(turns).withColumnRenamed("conv_id", "_kept")
    return render(turns.join(whole, F.col("conv_id").eqNullSafe(F.col("_kept")), "left_semi"))
