"""Mine hard negatives: for an anchor and each of its best positives, rows of other labels that score nearly as high.

Rows are dealt into blocks and every block gets a cover tree of its own. The anchors, also in
blocks, visit all trees twice: first for the positives, then for the negatives inside the windows
that the positives' scores set. Each tree returns only the few best rows per anchor.
"""

from __future__ import annotations

import math
import pickle

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window as Over
from pyspark.sql import functions as F

from pricelake.llm.cover_tree import CoverTree
from pricelake.session import materialize

POSITIVES, NEGATIVES = 5, 10
# A negative scores from 30% to 90% of the positive.
LEAST_PERCENT, MOST_PERCENT = 30, 90
STEPS = 256
TREE_ROWS, ANCHOR_ROWS = 4096, 4096


def _prepared(vectors: DataFrame, steps: int) -> DataFrame:
    """(vec_id, label, vec, dim) of the usable rows, with whole numbers for components."""
    usable = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    rows = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & usable & (F.size("embedding") > 0)).select(
        F.col("vec_id").cast("long"), F.col("label").cast("long"),
        F.transform("embedding", lambda x: F.floor(x.cast("double") * steps).cast("double")).alias("vec"))
    return rows.groupBy("vec_id").agg(F.min(F.struct("label", "vec")).alias("r")).select("vec_id", "r.*", F.size("r.vec").alias("dim"))


def _block(rows: int, size: int) -> Column:
    """Which of the blocks of about ``size`` rows, of ``rows`` in all, a row belongs to."""
    return F.pmod(F.xxhash64("vec_id"), F.lit(_blocks(rows, size)))


def _blocks(rows: int, size: int) -> int:
    return max(1, math.ceil(rows / size))


def _trees(rows: DataFrame) -> DataFrame:
    """(dim, block, tree): one cover tree per block."""

    def build(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values("vec_id")
        tree = CoverTree.build(part["vec_id"].to_numpy(), part["label"].to_numpy(), np.stack(part["vec"].to_numpy()))
        return pd.DataFrame({"dim": part["dim"].iloc[:1], "block": part["block"].iloc[:1], "tree": [pickle.dumps(tree)]})

    return rows.withColumn("block", _block(rows.count(), TREE_ROWS)).groupBy("dim", "block").applyInPandas(
        build, "dim int, block long, tree binary")


def _visit(anchors: DataFrame, trees: DataFrame, same: bool, k: int) -> DataFrame:
    """(anchor_id, low, high, found_id, score): up to ``k`` rows for each anchor, window and tree.

    ``anchors`` has vec_id, label, vec, dim and ``windows``, an array of (low, high). Every block of
    anchors meets every tree in a group of its own, so neither side is ever held whole in one place.
    """

    def search(key: tuple, packed: pd.DataFrame, asking: pd.DataFrame) -> pd.DataFrame:
        columns = ["anchor_id", "low", "high", "found_id", "score"]
        if packed.empty or asking.empty:
            return pd.DataFrame(columns=columns)
        tree, ids = pickle.loads(packed["tree"].iloc[0]), asking["vec_id"].to_numpy()
        # Anchors with fewer windows get some that nothing fits.
        low, high = np.full((2, len(ids), asking["low"].map(len).max()), math.inf)
        high *= -1
        for bounds, column in ((low, asking["low"]), (high, asking["high"])):
            for row, values in zip(bounds, column):
                row[: len(values)] = values
        query, window, found, scores = tree.search_many(
            np.stack(asking["vec"].to_numpy()), asking["label"].to_numpy(), same, ids, low, high, k)
        return pd.DataFrame(dict(zip(columns, (ids[query], low[query, window], high[query, window], found, scores))))

    def each(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))

    count = anchors.count()
    places = (trees.agg(F.max("block")).first()[0] or 0) + 1
    dealt = anchors.select("dim", each(places).alias("block"), _block(count, ANCHOR_ROWS).alias("asked"),
                           "vec_id", "label", "vec", F.col("windows.low").alias("low"), F.col("windows.high").alias("high"))
    copies = trees.select("dim", "block", each(_blocks(count, ANCHOR_ROWS)).alias("asked"), "tree")
    group = ["dim", "block", "asked"]
    return copies.groupBy(*group).cogroup(dealt.groupBy(*group)).applyInPandas(
        search, "anchor_id long, low double, high double, found_id long, score double")


def mine(vectors: DataFrame, is_anchor: Column, steps: int = STEPS) -> DataFrame:
    """anchor_id, positive_id, rank, negative_id, positive_score and negative_score.

    ``vectors`` has vec_id, label and embedding; ``is_anchor`` picks the anchors among its rows. Every
    component becomes the whole number of ``steps``-ths below it, so scores (inner products) are exact;
    higher ones come first, ties by smaller vec_id. An anchor's positives are its first 5 other rows of
    the same label; each gets the first 10 rows of other labels with 30% to 90% of its score. Rows
    without id or label, with an empty or null vector or with null or non-finite components take no
    part, and of rows that repeat a vec_id one does. Vectors of different length never meet.
    """
    rows = materialize(_prepared(vectors, steps))
    trees = materialize(_trees(rows))
    anchors = materialize(rows.where(is_anchor))
    best_first = Over.partitionBy("anchor_id").orderBy(F.desc("score"), "found_id")
    everything = F.array(F.struct(F.lit(-math.inf).alias("low"), F.lit(math.inf).alias("high")))
    positives = materialize(
        _visit(anchors.withColumn("windows", everything), trees, True, POSITIVES)
        .withColumn("place", F.row_number().over(best_first)).where(F.col("place") <= POSITIVES)
        .select("anchor_id", F.col("found_id").alias("positive_id"), F.col("score").alias("positive_score"),
                (F.col("score") * LEAST_PERCENT / 100).alias("low"), (F.col("score") * MOST_PERCENT / 100).alias("high"))
    )
    # Whole numbers between the bounds are the same between their rounded values.
    bounds = {"low": F.ceil("low").cast("double"), "high": F.floor("high").cast("double")}
    positives = positives.withColumns(bounds)
    windows = positives.where("low <= high").groupBy(F.col("anchor_id").alias("vec_id")).agg(
        F.collect_set(F.struct("low", "high")).alias("windows"))
    best_first = Over.partitionBy("anchor_id", "low", "high").orderBy(F.desc("score"), "found_id")
    negatives = (
        _visit(anchors.join(windows, "vec_id"), trees, False, NEGATIVES)
        .withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= NEGATIVES)
    )
    return negatives.join(positives, ["anchor_id", "low", "high"]).select(
        "anchor_id", "positive_id", "rank", F.col("found_id").alias("negative_id"),
        F.col("positive_score").cast("long"), F.col("score").cast("long").alias("negative_score"))
