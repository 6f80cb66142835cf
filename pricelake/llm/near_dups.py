"""Group documents whose word shingles overlap by at least three quarters.

SuperMinHash sketches propose pairs, full shingle sets confirm them, and union-find groups what
is linked. Only connections matter, so large families of copies are never expanded into pairs:

1. Documents with equal shingle sets become one class.
2. In every bucket of a sketch band, each class is paired with the smallest member; of these
   leaders it is compared with the one it meets in most bands.
3. Buckets that still hold several components have their remaining members compared with the
   others in blocks of bounded size, by sketch and then by full set.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from pricelake.llm.links import components
from pricelake.llm.shingles import mix, shingle_set, superminhash, text_chunks
from pricelake.llm.tables import read
from pricelake.session import materialize

PERCENT = 75
BANDS, ROWS = 48, 5
# Sketch agreement that a pair of the wanted similarity undercuts a few times in a million.
LEAST_AGREEMENT = 0.62
BLOCK = 500
_BROADCAST_IDS = 2_000_000


def sketches(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles, a 128-bit fingerprint of the shingle set and its sketch.

    The sketch keeps one byte of each SuperMinHash rank; texts without words have none.
    """

    def sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for rows in text_chunks(batch["text"]):
                sets = [shingle_set(t) for t in batch["text"].iloc[rows]]
                with np.errstate(over="ignore"):
                    ranks = mix(superminhash(sets, BANDS * ROWS)).astype(np.uint8)
                    prints = [[int(s.sum().view(np.int64)), int(mix(s).sum().view(np.int64))] for s in sets]
                yield pd.DataFrame(
                    {
                        "doc_id": batch["doc_id"].iloc[rows].to_numpy(),
                        "n_shingles": [len(s) for s in sets],
                        "print_a": [p[0] for p in prints],
                        "print_b": [p[1] for p in prints],
                        "sketch": [r.tobytes() if len(s) else None for r, s in zip(ranks, sets)],
                    }
                )

    schema = "doc_id long, n_shingles long, print_a long, print_b long, sketch binary"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(sketch, schema)


@F.pandas_udf(BooleanType())
def alike(a: pd.Series, b: pd.Series) -> pd.Series:
    """Whether two packed shingle sets reach the threshold."""
    return pd.Series([_overlap(x, y) for x, y in zip(a, b)], dtype=bool)


def confirm(pairs: DataFrame, docs: DataFrame) -> DataFrame:
    """The pairs (a, b) of document ids that are similar by their full shingle sets."""
    pairs = materialize(pairs)
    sets = materialize(_shingle_sets(docs, pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()))
    return (
        pairs.join(sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("set_a")), "a")
        .join(sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("set_b")), "b")
        .where(alike("set_a", "set_b"))
        .select("a", "b")
    )


def _shingle_sets(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """(doc_id, shingles) of the listed documents, the set as packed 64-bit hashes."""

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for rows in text_chunks(batch["text"]):
                part = batch.iloc[rows]
                yield pd.DataFrame({"doc_id": part["doc_id"], "shingles": [shingle_set(t).tobytes() for t in part["text"]]})

    ids = materialize(ids)
    listed = F.broadcast(ids) if ids.count() <= _BROADCAST_IDS else ids
    texts = docs.select(F.col("doc_id").cast("long"), "text").join(listed, "doc_id", "left_semi")
    return texts.mapInPandas(pack, "doc_id long, shingles binary").dropDuplicates(["doc_id"])


def _open_links(members: DataFrame, docs: DataFrame) -> DataFrame:
    """Links (a, b) between members of a bucket that are still in different components.

    ``members`` has bucket, band, doc_id, component and sketch. In each bucket the members outside
    its largest component are compared with all others, in blocks of at most about 500 by 500
    rows. A pair is looked at only in the first band that it shares, and by its full shingle sets
    if its sketches nearly agree. One link between a document and a component is enough.
    """
    counted = members.groupBy("bucket", "component").agg(F.count(F.lit(1)).alias("n"))
    buckets = (
        counted.groupBy("bucket")
        .agg(F.max(F.struct("n", "component")).alias("main"), F.sum("n").alias("size"), F.count(F.lit(1)).alias("k"))
        .where("k > 1")
        .select(
            "bucket",
            F.col("main.component").alias("main"),
            F.ceil(F.col("size") / BLOCK).alias("all_blocks"),
            F.ceil((F.col("size") - F.col("main.n")) / BLOCK).alias("rest_blocks"),
        )
    )
    placed = materialize(members.join(buckets, "bucket").withColumn("spot", F.xxhash64("doc_id", "bucket")))
    placed = placed.join(_shingle_sets(docs, placed.select("doc_id").distinct()), "doc_id")
    target = placed.select(
        "*",
        F.explode(F.sequence(F.lit(0), F.col("rest_blocks") - 1)).alias("q"),
        F.pmod("spot", F.col("all_blocks")).alias("t"),
        F.lit(False).alias("asks"),
    )
    query = placed.where("component <> main").select(
        "*",
        F.pmod("spot", F.col("rest_blocks")).alias("q"),
        F.explode(F.sequence(F.lit(0), F.col("all_blocks") - 1)).alias("t"),
        F.lit(True).alias("asks"),
    )
    blocks = (
        target.union(query)
        .groupBy("bucket", "band", "q", "t")
        .agg(F.collect_list(F.struct("asks", "doc_id", "component", "sketch", "shingles")).alias("m"))
        .select("band", "m.asks", "m.doc_id", "m.component", "m.sketch", "m.shingles")
    )

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for band, asks, ids, comps, raw, packed in batch.itertuples(index=False):
                asks, sketched = np.asarray(asks, bool), np.frombuffer(b"".join(raw), np.uint8).reshape(len(ids), -1)
                others = np.flatnonzero(~asks)
                for one in np.flatnonzero(asks):
                    same = sketched[others] == sketched[one]
                    agreement = same.mean(axis=1)
                    near = np.flatnonzero((agreement >= LEAST_AGREEMENT) & (comps[others] != comps[one]))
                    if not len(near):
                        continue
                    near = near[same[near].reshape(len(near), BANDS, ROWS).all(axis=2).argmax(axis=1) == band]
                    linked = set()
                    for other in others[near[np.argsort(-agreement[near])]]:
                        if comps[other] not in linked and _overlap(packed[one], packed[other]):
                            linked.add(comps[other])
                            found.append((ids[one], ids[other]))
            yield pd.DataFrame(found, columns=["a", "b"], dtype="int64")

    return blocks.mapInPandas(compare, "a long, b long")


def _overlap(a: bytes, b: bytes) -> bool:
    """Whether two packed shingle sets reach the threshold."""
    left, right = np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64)
    if 100 * min(len(left), len(right)) < PERCENT * max(len(left), len(right)):
        return False
    shared = len(np.intersect1d(left, right, assume_unique=True))
    return 100 * shared >= PERCENT * (len(left) + len(right) - shared)


def near_duplicates(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id and kept.

    ``docs`` needs doc_id (integer) and text; other columns are ignored. component_id is the
    smallest doc_id of the document's group, and only that document is kept. Null texts and texts
    without words have no shingles and stay alone. Rows that repeat a doc_id are one document.
    Rows without a doc_id are kept unless an identified document has the same shingles.
    """
    sketched = materialize(sketches(docs))
    print_ = ["print_a", "print_b", "n_shingles"]
    classes = materialize(
        sketched.where("n_shingles > 0").groupBy(*print_).agg(F.min("doc_id").alias("first_id"), F.first("sketch").alias("sketch"))
    )
    known = classes.where("first_id IS NOT NULL").select(F.col("first_id").alias("doc_id"), "sketch")
    byte = lambda band: F.substring("sketch", band * ROWS + 1, ROWS)
    banded = known.select("doc_id", F.posexplode(F.array(*[F.xxhash64(F.lit(k), byte(k)) for k in range(BANDS)])).alias("band", "bucket"))
    leaders = banded.groupBy("bucket").agg(F.min("doc_id").alias("leader"), F.max("doc_id").alias("last")).where("leader < last")
    shared = materialize(banded.join(leaders.select("bucket", "leader"), "bucket"))
    best = (
        shared.where("doc_id > leader")
        .groupBy("doc_id", "leader")
        .agg(F.count(F.lit(1)).alias("n"))
        .groupBy("doc_id")
        .agg(F.max_by("leader", F.struct("n", "leader")).alias("b"))
        .select(F.col("doc_id").alias("a"), "b")
    )
    links = materialize(confirm(best, docs))
    grouped = components(links)
    members = (
        shared.join(grouped.withColumnRenamed("node", "doc_id"), "doc_id", "left")
        .withColumn("component", F.coalesce("component", "doc_id"))
        .join(known, "doc_id")
    )
    more = _open_links(members, docs)
    final = components(links.union(more))
    named = classes.drop("sketch").join(final.withColumnRenamed("node", "first_id"), "first_id", "left").select(
        *print_, F.coalesce("component", "first_id").alias("component")
    )
    return (
        sketched.drop("sketch")
        .join(named, print_, "left")
        .withColumn("component_id", F.coalesce("component", "doc_id"))
        .select("doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))
    )


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """The documents of which no smaller-numbered near copy exists, with all their columns."""
    dropped = near_duplicates(docs).where(~F.col("kept")).select(F.col("doc_id").alias("_dropped")).distinct()
    return docs.join(dropped, docs["doc_id"].cast("long").eqNullSafe(dropped["_dropped"]), "left_anti")


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group and verdict of every document by five-word shingles at a similarity of 0.75."""
    return near_duplicates(read(spark, tables_dir, "documents"))
