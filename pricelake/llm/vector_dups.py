"""Group embeddings whose cosine reaches a threshold, and count the links of each.

Vectors are turned by a random rotation and reduced to the signs of their components. A sign code,
with one stored factor per vector, gives an unbiased estimate of its inner product with any other
vector; only pairs whose estimate comes within its error of the threshold are computed exactly.

No large group is ever compared pair by pair. Vectors within half the allowed angle of a common
centre are all linked to each other, so they form a ball, and every vector is compared with the
centres of balls instead of with their members:

1. Equal vectors become one class, counted once.
2. Pieces of the sign codes put the classes into buckets; a crowded bucket proposes a centre.
3. In every bucket each class meets the balls there. A ball that lies wholly inside or outside the
   threshold is settled by its centre; only members of balls across it are compared one by one.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from pricelake.llm.links import components
from pricelake.llm.tables import read
from pricelake.session import materialize

LEAST_COSINE = 0.95
# Two vectors at a cosine of 0.95 share none of the 48 buckets about once in 15,000 pairs.
BANDS, BAND_BITS = 48, 16
CODE_BITS, QUERY_BITS = 128, 4
_WORDS = CODE_BITS // 64
# Standard errors that an estimate may lie below the true value.
CONFIDENCE = 4.5
# Fewer vectors than this in a bucket are compared one by one; a centre is the mean of about 64.
BALL_LEAST, CENTRE_ROWS = 8, 64
_SLACK = 1e-7

_PLANES = [f"q{bit}_{word}" for bit in range(QUERY_BITS) for word in range(_WORDS)]
_CODED = (
    "id long, copies long, unit array<double>, buckets array<long>, factor double, low double, step double, total double, "
    + ", ".join(f"{c} long" for c in [f"code_{w}" for w in range(_WORDS)] + _PLANES)
)


@lru_cache(maxsize=4)
def rotation(dim: int) -> np.ndarray:
    """Random orthonormal directions for the bucket bits and the code bits of ``dim`` components."""
    bits = BANDS * BAND_BITS + CODE_BITS
    full = np.linalg.qr(np.random.default_rng(dim).standard_normal((max(dim, bits), max(dim, bits))))[0]
    return full[:bits, :dim].T.copy()


def _packed(bits: np.ndarray) -> np.ndarray:
    """Rows of 0/1 as rows of 64-bit integers."""
    return np.packbits(bits, axis=1).view(np.int64)


def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Unit vector, buckets, sign code and four-bit query form of (id, copies, vec) rows."""
    for batch in batches:
        for dim, part in batch.groupby(batch["vec"].map(len)):
            for at in range(0, len(part), 1000):
                rows = part.iloc[at : at + 1000]
                vec = np.stack(rows["vec"].to_numpy()).astype(np.float64)
                vec /= np.abs(vec).max(axis=1, keepdims=True)
                unit = vec / np.linalg.norm(vec, axis=1, keepdims=True)
                turned = unit @ rotation(dim)
                pieces = (turned[:, : BANDS * BAND_BITS] > 0).reshape(len(rows), BANDS, BAND_BITS)
                places = pieces @ (1 << np.arange(BAND_BITS)) + (np.arange(BANDS) << BAND_BITS) + (dim << 32)
                tail = turned[:, BANDS * BAND_BITS :]
                low = tail.min(axis=1)
                step = (tail.max(axis=1) - low) / (2**QUERY_BITS - 1)
                levels = np.rint((tail - low[:, None]) / step[:, None]).astype(np.int64)
                out = {
                    "id": rows["id"].to_numpy(), "copies": rows["copies"].to_numpy(), "unit": list(unit), "buckets": list(places),
                    "factor": np.abs(tail).sum(axis=1), "low": low, "step": step, "total": (low[:, None] + levels * step[:, None]).sum(axis=1),
                }
                codes = _packed(tail > 0)
                out |= {f"code_{w}": codes[:, w] for w in range(_WORDS)}
                for bit in range(QUERY_BITS):
                    plane = _packed((levels >> bit) & 1 > 0)
                    out |= {f"q{bit}_{w}": plane[:, w] for w in range(_WORDS)}
                yield pd.DataFrame(out)


def estimate_times_factor() -> Column:
    """Estimated inner product of a query (low, step, total, q*) and a code (code_*), times the code's factor."""
    ones = sum(F.bit_count(f"code_{w}") for w in range(_WORDS))
    levels = sum(
        F.bit_count(F.col(f"code_{w}").bitwiseAND(F.col(f"q{bit}_{w}"))) * 2**bit for bit in range(QUERY_BITS) for w in range(_WORDS)
    )
    return 2 * (F.col("low") * ones + F.col("step") * levels) - F.col("total")


def least_estimate(cosine: Column) -> Column:
    """Smallest estimate that a pair of at least this cosine gives, but for ``CONFIDENCE`` standard errors."""
    spread = math.sqrt(math.pi / 2 / CODE_BITS)
    return cosine - CONFIDENCE * (spread * F.sqrt(1 - cosine * cosine) + 0.011)


@F.pandas_udf(DoubleType())
def dot(a: pd.Series, b: pd.Series) -> pd.Series:
    """Inner products in double precision."""
    return pd.Series([float(np.dot(x, y)) for x, y in zip(a, b)], dtype="float64")


def _centre(rows: pd.DataFrame) -> pd.DataFrame:
    """Middle direction of the members sampled from one bucket."""
    units = np.stack(rows["unit"].to_numpy())
    mean = units.mean(axis=0)
    return pd.DataFrame({"id": rows["home"].iloc[:1], "copies": 0, "vec": [mean if mean.any() else units[0]]})


def _members(coded: DataFrame, half_angle: float) -> tuple[DataFrame, DataFrame]:
    """(members, centres): (id, ball, home, angle) of the classes that are in a ball, and its centre.

    Each class looks at the most crowded of its buckets. The middle of about 64 of those who look
    there becomes a centre, and whoever is within ``half_angle`` of it joins. The smallest id of a
    ball names it.
    """
    banded = coded.select("id", F.explode("buckets").alias("home"))
    crowded = banded.groupBy("home").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= BALL_LEAST)
    homes = materialize(banded.join(crowded, "home").groupBy("id").agg(F.max_by("home", F.struct("n", "home")).alias("home")))
    sizes = homes.groupBy("home").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= BALL_LEAST)
    sample = homes.join(sizes, "home").where(F.pmod(F.xxhash64("id"), F.ceil(F.col("n") / CENTRE_ROWS)) == 0)
    centres = materialize(
        sample.join(coded.select("id", "unit"), "id")
        .select("home", "unit")
        .groupBy("home")
        .applyInPandas(_centre, "id long, copies long, vec array<double>")
        .mapInPandas(encode, _CODED)
        .withColumnRenamed("id", "home")
    )
    near = materialize(
        homes.join(coded.select("id", "unit"), "id")
        .join(centres.select("home", F.col("unit").alias("centre")), "home")
        .select("id", "home", F.acos(F.least(F.lit(1.0), dot("unit", "centre"))).alias("angle"))
        .where(F.col("angle") <= half_angle)
    )
    return near.join(near.groupBy("home").agg(F.min("id").alias("ball")), "home"), centres


def near_vectors(vectors: DataFrame, least_cosine: float = LEAST_COSINE) -> DataFrame:
    """One row per vec_id of ``vectors`` (vec_id, embedding): vec_id, n_links, component_id and kept.

    ``n_links`` counts the other ids at a cosine of at least ``least_cosine``; ``component_id`` is the
    smallest vec_id that links lead to, and only that one is kept. Null and zero vectors, vectors with
    null or non-finite components and rows without a vec_id link with nothing, and so do vectors of
    different length. Rows that repeat a vec_id are one vector: if they differ, any usable one.
    """
    theta = math.acos(least_cosine)
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("vec"))
    usable = F.forall("vec", lambda x: x.isNotNull() & (F.abs(x) < math.inf)) & F.exists("vec", lambda x: x != 0)
    print_ = F.when(usable & F.col("vec_id").isNotNull(), F.struct(F.xxhash64("vec").alias("print_a"), F.xxhash64(F.lit(1), "vec").alias("print_b")))
    rows = rows.withColumn("print", print_)
    keyed = materialize(rows.groupBy("vec_id").agg(F.min("print").alias("print")).select("vec_id", "print.*"))
    prints = ["print_a", "print_b"]
    distinct = rows.where("print IS NOT NULL").groupBy("print").agg(F.first("vec").alias("vec")).select("print.*", "vec")
    classes = materialize(
        keyed.where("print_a IS NOT NULL").groupBy(*prints).agg(F.min("vec_id").alias("id"), F.count(F.lit(1)).alias("copies"))
        .join(distinct, prints)
    )
    coded = materialize(classes.select("id", "copies", "vec").mapInPandas(encode, _CODED))
    members, centres = _members(coded, theta / 2 - _SLACK)
    placed = materialize(
        coded.join(members, "id", "left").withColumn("ball", F.coalesce("ball", "id")).withColumn("angle", F.coalesce("angle", F.lit(0.0)))
    )
    code = ["unit", "factor", *[f"code_{w}" for w in range(_WORDS)]]
    sized = placed.groupBy("ball").agg(
        F.sum("copies").alias("size"), F.max("angle").alias("radius"), F.max("home").alias("home"))
    alone = sized.where("home IS NULL").join(coded.select(F.col("id").alias("ball"), *code), "ball")
    balls = materialize(alone.unionByName(sized.where("home IS NOT NULL").join(centres.select("home", *code), "home")))

    reach = least_estimate(F.cos(F.least(F.lit(math.pi), F.col("radius") + theta)))
    met = placed.select("ball", F.explode("buckets").alias("bucket")).distinct().join(
        balls.select("ball", *code[1:], (reach * F.col("factor")).alias("least")), "ball")
    asking = placed.select("id", F.col("ball").alias("own"), "low", "step", "total", *_PLANES, F.explode("buckets").alias("bucket"))
    likely = (estimate_times_factor() >= F.col("least")) & (F.col("own") != F.col("ball"))
    pairs = materialize(asking.join(met, "bucket").where(likely).select("id", "ball").distinct())

    angle = F.acos(F.greatest(F.lit(-1.0), F.least(F.lit(1.0), "cosine")))
    judged = materialize(
        pairs.join(placed.select("id", "unit"), "id")
        .join(balls.select("ball", "size", "radius", "home", F.col("unit").alias("centre")), "ball")
        .withColumn("cosine", dot("unit", "centre"))
        .withColumn("inside", F.when(F.col("home").isNull(), F.col("cosine") >= least_cosine)
                    .when(angle + F.col("radius") <= theta - _SLACK, True).when(angle - F.col("radius") > theta + _SLACK, False))
        .where("inside IS NULL OR inside")
        .select("id", "ball", "size", "inside", F.when(F.col("inside").isNull(), F.col("unit")).alias("unit"))
    )
    inner = placed.where("home IS NOT NULL").select("ball", "copies", F.col("unit").alias("other"))
    across = (
        judged.where("inside IS NULL").select("id", "ball", "unit").join(inner, "ball")
        .where(dot("unit", "other") >= least_cosine)
        .groupBy("id", "ball").agg(F.sum("copies").alias("size"))
    )
    links = materialize(judged.where("inside").select("id", "ball", "size").unionByName(across))

    groups = components(
        links.select(F.col("id").alias("a"), F.col("ball").alias("b")).union(placed.where("id <> ball").select("id", "ball")))
    counted = (
        placed.select("id", "ball").join(sized.select("ball", "size"), "ball")
        .join(links.groupBy("id").agg(F.sum("size").alias("more")), "id", "left")
        .join(groups.withColumnRenamed("node", "id"), "id", "left")
        .select("id", (F.col("size") - 1 + F.coalesce("more", F.lit(0))).alias("n_links"), F.coalesce("component", "id").alias("component"))
    )
    named = classes.select(*prints, "id").join(counted, "id").drop("id")
    return keyed.join(named, prints, "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component", "vec_id").alias("component_id"),
        F.col("vec_id").eqNullSafe(F.coalesce("component", "vec_id")).alias("kept"),
    )


def near_vector_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and group of every embedding at a cosine of 0.95."""
    return near_vectors(read(spark, tables_dir, "embeddings"))
