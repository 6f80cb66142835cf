"""Find benchmark passages in training texts, also where many words were replaced.

A passage that shares enough words with an item has three of them close together, however the
replaced words are spread. Pairs of words at small distances therefore propose every alignment of a
text with an item that can count; a third equal word nearby and then all the words confirm it.
All of it runs as column expressions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelake.llm.tables import read
from pricelake.session import materialize

# Thirteen equal words within 22, or 60% of a shorter item; items under ten words count word for word.
SPAN = 22
LEAST_WORDS = 13
LEAST_PERCENT = 60
WHOLE = 10
_BROADCAST_ROWS = 1_000_000
# Words that a text advances by from one block to the next.
_BLOCK = 500
# Equal words that lie together in every passage that counts.
_CLUSTER = 3


def _words(text: Column) -> Column:
    """Hashes of the lower-case runs of letters and digits; none for null."""
    found = F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(r"[\p{L}\p{N}]+"), F.lit(0))
    return F.transform(found, lambda w: F.xxhash64(w))


def _bounded(rows: DataFrame) -> DataFrame:
    """``rows`` (materialised), marked for broadcast if they are at most a million."""
    return F.broadcast(rows) if rows.count() <= _BROADCAST_ROWS else rows


def _items(benchmark: DataFrame) -> DataFrame:
    """Each distinct item with the number of words that must be equal and how near three of them are.

    Of m equal words among n, every second one splits the passage into (m - 1) // 2 stretches of three
    equal words, so the shortest stretch spans at most (n - 1) // ((m - 1) // 2) places: four or less,
    however long the item is. The nearest two of the three are at most half of that apart.
    """
    n = F.size("item")
    share = F.when(n < WHOLE, n).otherwise(F.ceil(n * LEAST_PERCENT / 100))
    return (
        benchmark.select("item_id", _words(F.col("text")).alias("item"))
        .groupBy("item")
        .agg(F.min("item_id").alias("item_id"))
        .where(n > 0)
        .withColumn("needed", F.least(F.lit(LEAST_WORDS), share).cast("int"))
        .withColumn("near", F.floor((F.least(n, F.lit(SPAN)) - 1) / F.greatest(F.lit(1), F.floor((F.col("needed") - 1) / (_CLUSTER - 1)))).cast("int"))
        .withColumn("item_key", F.xxhash64("item"))
    )


def _pairs(items: DataFrame) -> DataFrame:
    """(seed, item_key, item_place) for all pairs of words that can be the nearest two of three."""
    gaps = items.select("*", F.explode(F.sequence(F.lit(1), F.floor(F.col("near") / (_CLUSTER - 1)).cast("int"))).alias("gap"))
    places = gaps.select("*", F.explode(F.sequence(F.lit(0), F.size("item") - 1 - F.col("gap"))).alias("item_place"))
    pair = [F.get("item", F.col("item_place")), F.get("item", F.col("item_place") + F.col("gap"))]
    return places.select(F.xxhash64("gap", *pair).alias("seed"), "item_key", "item_place")


def _most_equal(start: Column) -> Column:
    """The most equal words of ``words`` and ``item`` within any ``SPAN`` places around the matching pair.

    ``start`` is how far the text's words are ahead of the item's. One bit per place remembers which of
    the last places were equal.
    """
    around = F.sequence(F.col("item_place") - SPAN + 1, F.col("item_place") + SPAN - 1)
    state = F.struct(F.lit(0).cast("long").alias("last"), F.lit(0).alias("most"))

    def step(seen: Column, k: Column) -> Column:
        equal = F.coalesce((F.get("item", k) == F.get("words", k + start)).cast("long"), F.lit(0).cast("long"))
        last = (F.shiftleft(seen["last"], 1) + equal).bitwiseAND(F.lit(2**SPAN - 1))
        return F.struct(last.alias("last"), F.greatest(seen["most"], F.bit_count(last)).alias("most"))

    return F.aggregate(around, state, step, lambda seen: seen["most"])


def find_leaks(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id") -> DataFrame:
    """(``key``, item_id, matched, item_words) for every benchmark passage found in a document.

    A passage counts if 13 words are equal within 22 consecutive words of the item, in the same places;
    of items under 22 words, 60% must be equal, and all if there are fewer than ten. Every such passage
    is found. An item of one or two words counts only as the whole text. Of items with equal texts, the
    smallest item_id is reported. Null texts match nothing. Words are compared by 64-bit hashes. The
    texts are read once per million pairs of the benchmark, about one pair for each of its words.
    """
    items = materialize(_items(benchmark))
    longer = items.where(F.size("item") >= _CLUSTER)
    wanted = materialize(_pairs(longer))
    near = longer.agg(F.coalesce(F.max("near"), F.lit(_CLUSTER - 1))).first()[0]
    hashed = docs.select(key, _words(F.col("text")).alias("text_words"))
    # The outer forms, because for the inner ones the optimizer copies the hashing into a filter.
    starts = F.sequence(F.lit(0), F.size("text_words"), F.lit(_BLOCK))
    blocks = F.transform(starts, lambda s: F.slice("text_words", s + 1, _BLOCK + 2 * SPAN))
    places = hashed.select(key, F.explode_outer(blocks).alias("words")).select(key, "words", F.posexplode_outer("words").alias("place", "word"))
    seeds = [F.xxhash64(F.lit(gap), "word", F.get("words", F.col("place") + gap)) for gap in range(1, near // (_CLUSTER - 1) + 1)]
    seeded = places.select(key, "words", "place", F.explode_outer(F.array(*seeds)).alias("seed"))
    at = lambda k: F.get("words", F.col("place") + k) == F.get("item", F.col("item_place") + k)
    close = sum((F.when(at(k), 1).otherwise(0) for k in range(1 - near, near + 1)), F.lit(0)) >= _CLUSTER

    def found(part: int) -> DataFrame:
        mine = F.pmod("item_key", F.lit(parts)) == part
        hits = seeded.join(F.broadcast(wanted.where(mine)), "seed").join(F.broadcast(items.where(mine)), "item_key")
        # Exploding keeps the full comparison behind the cheap one; as a plain column it would move into the same filter.
        return (
            hits.where(close)
            .select(key, "item_id", "needed", F.size("item").alias("item_words"),
                    F.explode_outer(F.array(_most_equal(F.col("place") - F.col("item_place")))).alias("matched"))
            .where("matched >= needed")
        )

    parts = 1 + wanted.count() // _BROADCAST_ROWS
    passages = reduce(DataFrame.union, map(found, range(parts)))
    tiny = materialize(items.where(F.size("item") < _CLUSTER))
    if not tiny.isEmpty():
        whole = hashed.where(F.size("text_words") < _CLUSTER).join(tiny, F.col("text_words") == F.col("item"))
        passages = passages.union(whole.select(key, "item_id", "needed", F.size("item"), "needed"))
    return passages.groupBy(key, "item_id").agg(F.max("matched").alias("matched"), F.first("item_words").alias("item_words"))


def drop_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents without a benchmark passage, with all their columns.

    Texts are told apart by a 128-bit fingerprint, so missing and repeated ids do no harm.
    """
    print_ = F.struct(F.xxhash64("text"), F.xxhash64(F.lit(1), "text"))
    leaked = find_leaks(docs.select("text", print_.alias("_print")), benchmark, "_print").select(F.col("_print").alias("_leaked")).distinct()
    return docs.join(_bounded(materialize(leaked)), print_ == F.col("_leaked"), "left_anti")


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the benchmark items it contains and whether it is clean."""
    docs = read(spark, tables_dir, "documents").select("doc_id", "text")
    leaks = find_leaks(docs, read(spark, tables_dir, "benchmark"))
    listed = materialize(leaks.groupBy("doc_id").agg(F.sort_array(F.collect_list("item_id")).alias("item_ids")))
    return (
        docs.select("doc_id")
        .join(_bounded(listed), "doc_id", "left")
        .select("doc_id", F.col("item_ids").isNotNull().alias("leaked"), F.coalesce("item_ids", F.array().cast("array<long>")).alias("item_ids"))
    )
