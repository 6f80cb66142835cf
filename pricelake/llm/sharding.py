"""Deal documents into shards of near equal size, keeping equal texts together.

Groups of equal texts are packed by best-fit decreasing. The groups that matter for the balance
are few, whatever the size of the corpus; all others are tied into small bundles first.
"""

from __future__ import annotations

from bisect import bisect_left, insort

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelake.llm.running import running_starts
from pricelake.llm.tables import read
from pricelake.session import materialize

SHARDS = 8
FINENESS = 1000
BUNDLES = 4096
PIECES = 256


def pack(sizes: dict, capacity: int) -> list[list]:
    """Best-fit decreasing: the fewest shards of ``capacity`` that this rule needs.

    The shards stay ordered by the room they have left, so binary search finds the tightest one
    that takes an item. An item above the capacity gets a shard of its own.
    """
    room: list[tuple[int, int]] = []
    shards: list[list] = []
    for item, size in sorted(sizes.items(), key=lambda x: (-x[1], x[0])):
        at = bisect_left(room, (size, -1))
        if at < len(room):
            left, shard = room.pop(at)
        else:
            left, shard = capacity, len(shards)
            shards.append([])
        shards[shard].append(item)
        insort(room, (left - size, shard))
    return shards


def pack_evenly(sizes: dict, shards: int) -> list[list]:
    """The packing into at most ``shards`` shards with the smallest capacity that allows it."""
    low = max([-(-sum(sizes.values()) // shards), *sizes.values()], default=1)
    high = 2 * low
    best = pack(sizes, high)
    while low < high and (high - low) * 10_000 > low:
        middle = (low + high) // 2
        packed = pack(sizes, middle)
        if len(packed) <= shards:
            high, best = middle, packed
        else:
            low = middle + 1
    return best


def assign_shards(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Add ``shard`` and ``slot`` to documents with doc_id, size, text_hash and text_crc32.

    Rows equal in the last three columns are one group. A group stays whole unless it alone
    exceeds an even share; then it is cut into pieces by doc_id. Groups below 1/1000 of a share
    are tied into 4096 bundles by hash. So at most shards x 1000 groups, the pieces and the
    bundles are packed, however many documents there are. ``slot`` counts from 0 without gaps
    within each shard, in hash-random order.
    """
    group = ["text_hash", "text_crc32", "size"]
    total = docs.agg(F.sum("size")).first()[0] or 0
    weight = F.col("_n") * F.col("size")
    large = (
        docs.groupBy(*group)
        .agg(F.count(F.lit(1)).alias("_n"))
        .where(weight * shards * FINENESS >= total)
        .select(*group, F.when(weight * shards > total, PIECES).otherwise(1).alias("_pieces"))
    )
    piece = F.pmod(F.xxhash64("doc_id"), F.col("_pieces").cast("long"))
    united = docs.join(F.broadcast(large), group, "left").withColumn(
        "_unit",
        F.when(F.col("_pieces").isNull(), F.concat(F.lit("bundle "), F.pmod("text_hash", F.lit(BUNDLES)).cast("string")))
        .otherwise(F.concat_ws(" ", "text_hash", "text_crc32", "size", piece)),
    )
    sizes = {r[0]: r[1] for r in united.groupBy("_unit").agg(F.sum("size")).collect()}
    packed = [(unit, shard) for shard, units in enumerate(pack_evenly(sizes, shards)) for unit in units]
    plan = docs.sparkSession.createDataFrame(packed, "_unit string, shard int")
    dealt = united.join(F.broadcast(plan), "_unit").withColumns(
        {"_key": F.xxhash64("doc_id", *group), "_one": F.lit(1).cast("long")}
    )
    return running_starts(dealt, "shard", "_key", "_one", "slot").drop("_unit", "_pieces", "_key", "_one")


def measured(docs: DataFrame, *carried) -> DataFrame:
    """doc_id, UTF-8 bytes plus one and hashes of each text; a null text counts as no bytes."""
    text = F.col("text").cast("binary")
    return docs.select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.coalesce(F.crc32(text), F.lit(0)).alias("text_crc32"),
        F.xxhash64("text").alias("text_hash"),
        *carried,
    )


def shard_documents(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """The documents with their ``shard`` and ``slot``; columns of those names are replaced."""
    kept = [c for c in docs.columns if c not in ("shard", "slot")]
    dealt = assign_shards(measured(docs, F.struct(*kept).alias("_row")), shards)
    return dealt.select("_row.*", "shard", "slot")


def shard_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shard and slot of every document, with sizes near equal."""
    docs = materialize(measured(read(spark, tables_dir, "documents")))
    return assign_shards(docs).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
