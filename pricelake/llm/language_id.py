"""Identify the language of texts with one Bloom filter for all languages.

A slot of the filter holds one bit per language. The bits common to the slots of an n-gram tell at
once every language that uses it. A language's share of the text's n-grams, less what the filter
lets through by chance, decides.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelake.llm.shingles import mix
from pricelake.llm.tables import held_out, read
from pricelake.session import materialize

SAMPLE = 3000
UNKNOWN = "und"
HASHES = 3
_SLOTS_PER_GRAM = 16
_CHUNK_CHARS = 1_000_000


class Grams:
    """Hashes of all runs of four characters, where a word boundary counts as one space."""

    def __init__(self):
        points = range(0x110000)
        self.letter = np.fromiter((chr(p).isalpha() for p in points), bool, len(points))

    def of(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(hashes, the text each belongs to, whether each text has a letter)."""
        parts = [f" {t.lower()} " if t else " " for t in texts]
        points = np.frombuffer("".join(parts).encode("utf-32-le", "surrogatepass"), np.uint32)
        owner = np.repeat(np.arange(len(parts)), [len(p) for p in parts])
        letter = self.letter[points]
        lettered = np.bincount(owner[letter], minlength=len(parts)) > 0
        keep = letter | np.concatenate([[True], letter[:-1] | (owner[1:] != owner[:-1])])
        points, owner = np.where(letter, points, 32)[keep].astype(np.uint64), owner[keep]
        if len(points) < 4:
            return np.empty(0, np.uint64), np.empty(0, np.int64), lettered
        whole = owner[3:] == owner[:-3]
        head = points[:-3] | points[1:-2] << np.uint64(21) | points[2:-1] << np.uint64(42)
        with np.errstate(over="ignore"):
            return mix(mix(head[whole]) ^ points[3:][whole]), owner[3:][whole], lettered


def chunks(batch: pd.DataFrame) -> Iterator[pd.DataFrame]:
    """Consecutive rows of about a million characters."""
    ends = batch["text"].str.len().fillna(0).cumsum() // _CHUNK_CHARS
    for _, rows in batch.groupby(ends, sort=False):
        yield rows


@dataclass
class LanguageFilter:
    """The languages, most frequent first, and the slots: (slot, language / 8) bytes of bits."""

    languages: list[str]
    slots: np.ndarray

    @classmethod
    def build(cls, languages: list[str], hashes: np.ndarray, members: np.ndarray) -> LanguageFilter:
        """``members`` (gram, language) says which languages use each gram."""
        size = 1 << max(10, int(np.ceil(np.log2(max(1, len(hashes)) * _SLOTS_PER_GRAM))))
        slots = np.zeros((size, (len(languages) + 7) // 8), np.uint8)
        bits = np.packbits(members, axis=1)
        for k in range(HASHES):
            np.bitwise_or.at(slots, cls.slot(hashes, k, size), bits)
        return cls(languages, slots)

    @staticmethod
    def slot(hashes: np.ndarray, k: int, size: int) -> np.ndarray:
        return ((hashes >> np.uint64(21 * k)) & np.uint64(size - 1)).astype(np.int64)

    def chance(self) -> np.ndarray:
        """How often each language claims an n-gram it does not have."""
        filled = np.unpackbits(self.slots, axis=1, count=len(self.languages)).mean(axis=0)
        return filled**HASHES

    def shares(self, hashes: np.ndarray, owner: np.ndarray, texts: int) -> np.ndarray:
        """(text, language): corrected share of the text's n-grams that the language has."""
        found = self.slots[self.slot(hashes, 0, len(self.slots))]
        for k in range(1, HASHES):
            found &= self.slots[self.slot(hashes, k, len(self.slots))]
        total = np.maximum(np.bincount(owner, minlength=texts), 1)
        counts = np.empty((texts, len(self.languages)))
        for i in range(len(self.languages)):
            has = found[:, i // 8] >> (7 - i % 8) & 1
            counts[:, i] = np.bincount(owner, has, texts) / total
        chance = self.chance()
        return np.maximum(0, (counts - chance) / (1 - chance))


def fit_languages(docs: DataFrame, sample: int = SAMPLE) -> LanguageFilter | None:
    """Learn from about ``sample`` labelled documents of each language, chosen by hash.

    A language uses an n-gram if at least 2% of its documents have it, and no less than a fifth
    as often as any other language: texts with a few foreign lines do no harm. Returns None
    without a labelled text.
    """
    known = docs.where("lang IS NOT NULL AND text IS NOT NULL")
    sizes = known.groupBy("lang").agg(F.count(F.lit(1)).alias("n")).orderBy(F.desc("n"), "lang").collect()
    if not sizes:
        return None
    languages = [r["lang"] for r in sizes]
    rates = docs.sparkSession.createDataFrame(
        [(i, r["lang"], min(1.0, sample / r["n"])) for i, r in enumerate(sizes)], "language int, lang string, rate double"
    )
    chosen = known.join(F.broadcast(rates), "lang").where(
        F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < F.col("rate") * 1_000_000
    )

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        grams = Grams()
        for batch in batches:
            for rows in chunks(batch):
                hashes, owner, _ = grams.of(rows["text"].tolist())
                once = pd.DataFrame({"gram": hashes.view(np.int64), "doc": owner}).drop_duplicates()
                once["language"] = rows["language"].to_numpy()[once["doc"]]
                yield once.groupby(["gram", "language"], as_index=False).size().rename(columns={"size": "n"})

    chosen = materialize(chosen.select("text", "language"))
    docs_of = {r["language"]: r["n"] for r in chosen.groupBy("language").agg(F.count(F.lit(1)).alias("n")).collect()}
    fitted = docs.sparkSession.createDataFrame([*docs_of.items()], "language int, docs long")
    used = (
        chosen.mapInPandas(count, "gram long, language int, n long")
        .groupBy("gram", "language")
        .agg(F.sum("n").alias("n"))
        .join(F.broadcast(fitted), "language")
        .withColumn("share", F.col("n") / F.col("docs"))
        .where("share >= 0.02")
        .toPandas()
    )
    used = used[used["share"] >= 0.2 * used.groupby("gram")["share"].transform("max")]
    codes, grams = pd.factorize(used["gram"])
    members = np.zeros((len(grams), len(languages)), bool)
    members[codes, used["language"]] = True
    return LanguageFilter.build(languages, np.asarray(grams, np.int64).view(np.uint64), members)


def identify(docs: DataFrame, model: LanguageFilter | None) -> DataFrame:
    """Add ``lang_pred`` and ``score``, the language's part of the shares of all languages.

    Texts that are null or have no letter are ``und`` with score 0, as is every text without a
    model. A text without any known n-gram gets the most frequent language with score 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        grams, model = Grams(), shared.value
        for batch in batches:
            parts = [pd.DataFrame({"lang_pred": [], "score": []})]
            for rows in chunks(batch.to_frame("text")) if model else ():
                hashes, owner, lettered = grams.of(rows["text"].tolist())
                shares = model.shares(hashes, owner, len(rows))
                best, total = shares.argmax(axis=1), shares.sum(axis=1)
                names = np.array(model.languages, object)[best]
                score = shares.max(axis=1) / np.where(total > 0, total, 1)
                parts.append(
                    pd.DataFrame({"lang_pred": np.where(lettered, names, UNKNOWN), "score": np.where(lettered, score, 0.0)})
                )
            found = pd.concat(parts[1:] or [pd.DataFrame({"lang_pred": [UNKNOWN] * len(batch), "score": 0.0})])
            yield found.reset_index(drop=True)

    return (
        docs.withColumn("_found", predict("text"))
        .withColumns({"lang_pred": F.col("_found.lang_pred"), "score": F.col("_found.score")})
        .drop("_found")
    )


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document, learned from the documents that are not held out."""
    docs = read(spark, tables_dir, "documents")
    model = fit_languages(docs.select("doc_id", "text", "lang").where(~held_out(F.col("doc_id"))))
    return identify(docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "text"), model).drop("text")
