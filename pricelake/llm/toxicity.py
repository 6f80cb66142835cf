"""Find toxic words in texts, and score texts by their most toxic one.

Labels say which documents are toxic, not where. Word features that occur significantly more
often in toxic documents, and hardly ever in clean ones, mark the toxic tokens; a conditional
random field learns the tags from these tokens in their context.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelake.llm.crf import PREFIXES, WORD, Scorer, Tagger, features
from pricelake.llm.shingles import shingle_set, superminhash, text_chunks
from pricelake.llm.tables import held_out, read
from pricelake.session import materialize

SAMPLE = 8000
THRESHOLD = 0.3
REACH = 4


def _one_of_each_family(sample: DataFrame) -> DataFrame:
    """Thin out near copies, which would make every word of a copied document look telling.

    Documents that agree in one of four ranks of their word shingles are taken for copies.
    """

    def rank(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for rows in text_chunks(batch["text"]):
                part = batch.iloc[rows]
                with np.errstate(over="ignore"):
                    ranks = superminhash([shingle_set(t) for t in part["text"]], 4).view(np.int64)
                yield part.assign(**{f"rank{k}": ranks[:, k] for k in range(4)})

    ranked = sample.select("doc_id", "text", "toxic").mapInPandas(
        rank, "doc_id long, text string, toxic int, rank0 long, rank1 long, rank2 long, rank3 long"
    )
    for k in range(4):
        ranked = ranked.groupBy(f"rank{k}").agg(F.min_by(F.struct(*ranked.columns), "doc_id").alias("r")).select("r.*")
    return materialize(ranked.select("doc_id", "text", "toxic"))


def _seeds(sample: DataFrame) -> set[str]:
    """Word features of toxic documents: they are fifty times as frequent there, and chance
    would hardly make one of all features so one-sided (a likelihood-ratio test)."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [Counter(), Counter()]
            for text, toxic in zip(batch["text"], batch["toxic"]):
                found[toxic].update({f for w in set(WORD.findall(text or "")) for f in features(w)})
            rows = [(f, found[0][f], n) for f, n in found[1].items()] + [
                (f, n, 0) for f, n in found[0].items() if f not in found[1]
            ]
            yield pd.DataFrame(rows, columns=["feature", "clean", "toxic"])

    counts = materialize(
        sample.select("text", "toxic")
        .mapInPandas(count, "feature string, clean long, toxic long")
        .groupBy("feature")
        .agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
        .where("toxic > 2")
    )
    sizes = {r["toxic"]: r["n"] for r in sample.groupBy("toxic").agg(F.count(F.lit(1)).alias("n")).collect()}
    if len(sizes) < 2:
        return set()
    rate = sizes[1] / (sizes[0] + sizes[1])
    both = F.col("clean") + F.col("toxic")
    evidence = 2 * (
        F.col("toxic") * F.log(F.col("toxic") / (both * rate))
        + F.col("clean") * F.log(F.greatest(F.col("clean"), F.lit(0.5)) / (both * (1 - rate)))
    )
    least = 1.9 * np.log(max(2, counts.count()))
    chosen = counts.where((F.col("clean") * sizes[1] * 50 <= F.col("toxic") * sizes[0]) & (evidence >= float(least)))
    return {r["feature"] for r in chosen.select("feature").collect()}


def fit_tagger(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> Tagger:
    """Fit on at most ``sample`` toxic and as many clean labelled documents, in hash order.

    ``docs`` has doc_id and text, ``labels`` doc_id and toxic. Each document gives at most three
    windows of nine words, which bounds what is fitted in memory. Without both kinds of labels, or
    without telling words, the tagger marks nothing.
    """
    known = labels.where("toxic IN (0, 1)").select("doc_id", F.col("toxic").cast("int")).dropDuplicates(["doc_id"])
    chosen = None
    for kind in (0, 1):
        part = known.where(F.col("toxic") == kind).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
        chosen = part if chosen is None else chosen.union(part)
    texts = _one_of_each_family(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"))
    seeds = _seeds(texts)
    if not seeds:
        return Tagger()

    starts = {seed[: PREFIXES[0]] for seed in seeds}

    def windows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text, toxic in batch[["doc_id", "text", "toxic"]].itertuples(index=False):
                words = WORD.findall(text or "")
                tags = [int(bool(toxic) and not seeds.isdisjoint(features(w))) for w in words]
                draw = np.random.default_rng(int(doc_id) % 2**32).permutation
                if toxic:
                    drawn = draw(np.flatnonzero(tags))[:3]
                else:  # words that begin like a toxic one teach the difference
                    close = [k for k, w in enumerate(words) if not starts.isdisjoint(features(w))]
                    drawn = [*draw(np.array(close, int))[:2], *draw(len(words))[:1]]
                padded, marks = [""] * REACH + words + [""] * REACH, [0] * REACH + tags + [0] * REACH
                rows += [(padded[c : c + 2 * REACH + 1], marks[c : c + 2 * REACH + 1]) for c in drawn]
            yield pd.DataFrame(rows, columns=["words", "tags"])

    found = texts.mapInPandas(windows, "words array<string>, tags array<int>").collect()
    found.sort()
    return Tagger.fit([r["words"] for r in found], [r["tags"] for r in found])


def tag_toxic(docs: DataFrame, tagger: Tagger, threshold: float = THRESHOLD) -> DataFrame:
    """Add ``score`` (the largest marginal of any word, 0 without words), ``predicted`` and
    ``spans``, the character ranges of words whose marginal reaches the threshold."""
    shared = docs.sparkSession.sparkContext.broadcast(tagger)

    @F.pandas_udf("score double, spans array<struct<start: int, stop: int>>")
    def tag(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        scorer = Scorer(shared.value)
        for batch in batches:
            scores, spans = [], []
            for rows in text_chunks(batch):
                texts = batch.iloc[rows].tolist()
                for text, chances in zip(texts, scorer.marginals(texts)):
                    scores.append(float(chances.max()) if len(chances) else 0.0)
                    hits = WORD.finditer(text) if scores[-1] >= threshold else ()
                    spans.append([{"start": m.start(), "stop": m.end()} for m, p in zip(hits, chances) if p >= threshold])
            yield pd.DataFrame({"score": scores, "spans": spans})

    return (
        docs.withColumn("_tag", tag("text"))
        .withColumns({"score": F.col("_tag.score"), "spans": F.col("_tag.spans")})
        .withColumn("predicted", (F.col("score") >= threshold).cast("int"))
        .drop("_tag")
    )


def corpus_tagger(spark: SparkSession, tables_dir: str) -> Tagger:
    """The tagger fitted on the labelled documents that are not held out."""
    labels = read(spark, tables_dir, "labels").where(~held_out(F.col("doc_id")))
    return fit_tagger(read(spark, tables_dir, "documents"), labels)


def drop_toxic(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """The documents without a toxic word, with all their columns."""
    packed = docs.select("text", F.struct("*").alias("_row"))
    return tag_toxic(packed, tagger).where("predicted = 0").select("_row.*")


def toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score, verdict and toxic spans of every document."""
    docs = read(spark, tables_dir, "documents").select("doc_id", "text")
    tagged = tag_toxic(docs, corpus_tagger(spark, tables_dir))
    return tagged.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", "predicted", "spans")
