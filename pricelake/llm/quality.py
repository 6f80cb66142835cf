"""Judge texts by counts of words, symbols and repetitions, and by how far their distribution of
characters and common words lies from that of every language of the corpus.

All of it runs as column expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelake.llm.tables import WORD, read

SPACES = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
COMMON = 12
LEAST_WORDS = 50
CHARACTER_DISTANCE = 0.3
WORD_DISTANCE = 0.4
CLASSES = {"upper": r"\p{Lu}", "digit": r"\p{Nd}", "mark": r"[\p{P}\p{S}]"}


def _without(text: Column, characters: str) -> Column:
    return F.length(F.translate(text, characters, ""))


def with_counts(docs: DataFrame) -> DataFrame:
    """Add ``words`` and the base counts of each text; a null text counts as an empty one.

    n_repeat_words counts the words covered by three-word windows that occur at least twice.
    """
    text = F.coalesce("text", F.lit(""))
    has_word = lambda line: _without(line, SPACES) > 0
    window = lambda i: F.xxhash64(*[F.get("words", i + k) for k in range(3)])
    counted = docs.withColumns(
        {
            "words": F.regexp_extract_all(text, F.lit(WORD), F.lit(0)),
            "word_chars": _without(text, SPACES).cast("long"),
            "n_symbols": (F.length(text) - _without(text, SYMBOLS)).cast("long"),
            "lines": F.filter(F.split(text, "\n"), has_word),
        }
    ).withColumns(
        {
            "n_words": F.size("words").cast("long"),
            "n_dup_lines": (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long"),
            "windows": F.when(
                F.size("words") > 3, F.transform(F.sequence(F.lit(0), F.size("words") - 3), window)
            ).otherwise(F.array().cast("array<long>")),
        }
    )
    # Windows sorted by hash lie beside their repetitions; most texts have none and skip the sort.
    repeats = F.size(F.array_distinct("windows")) < F.size("windows")
    placed = F.when(repeats, F.array_sort(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i")))))
    beside = lambda x, i: (F.get("placed", i + 1)["h"] == x["h"]) | (
        (i > 0) & (F.get("placed", F.greatest(i - 1, F.lit(0)))["h"] == x["h"])
    )
    covered = F.aggregate(
        "starts",
        F.struct(F.lit(0).alias("n"), F.lit(-3).alias("last")),
        lambda a, x: F.struct((a["n"] + F.least(F.lit(3), x - a["last"])).alias("n"), x.alias("last")),
        lambda a: a["n"],
    )
    return (
        counted.withColumn("placed", placed)
        .withColumn("starts", F.sort_array(F.filter("placed", beside)["i"]))
        .withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("long"))
        .drop("lines", "windows", "placed", "starts")
    )


def _class_counts(text: Column) -> dict[str, Column]:
    return {name: F.regexp_count(text, F.lit(p)) for name, p in CLASSES.items()}


def language_references(docs: DataFrame) -> list[dict]:
    """For each language: the share of each character class and of its most common words.

    Computed over all labelled documents, with a bounded sketch for the words. Without any label
    the whole corpus is one reference; without words there is none.
    """
    text = F.coalesce("text", F.lit(""))
    labelled = docs.where("lang IS NOT NULL")
    if labelled.isEmpty():
        labelled = docs.withColumn("lang", F.lit(""))
    sums = labelled.select("lang", F.length(text).alias("chars"), *[c.alias(k) for k, c in _class_counts(text).items()])
    sums = {r["lang"]: r for r in sums.groupBy("lang").agg(*[F.sum(c).alias(c) for c in sums.columns[1:]]).collect()}
    words = labelled.select("lang", F.explode(F.regexp_extract_all(F.lower(text), F.lit(WORD), F.lit(0))).alias("word"))
    tops = words.groupBy("lang").agg(F.count(F.lit(1)).alias("n"), F.expr(f"approx_top_k(word, {COMMON}, 4096)").alias("top"))
    return [
        {
            "classes": {k: sums[r["lang"]][k] / sums[r["lang"]]["chars"] for k in CLASSES},
            "words": {t["item"]: t["count"] / r["n"] for t in r["top"]},
        }
        for r in tops.collect()
    ]


def _divergence(shares: list[tuple[Column, float]]) -> Column:
    """Jensen-Shannon distance, from 0 to 1, of two distributions; each may lack a last part,
    which takes what is left of 1."""
    rest = F.greatest(F.lit(0.0), 1 - sum((p for p, _ in shares), F.lit(0.0)))
    total = F.lit(0.0)
    for p, q in [*shares, (rest, max(0.0, 1 - sum(q for _, q in shares)))]:
        middle = (p + q) / 2
        own = F.when(p > 0, p * F.log2(p / middle)).otherwise(0.0)
        other = q * F.log2(F.lit(q) / middle) if q > 0 else F.lit(0.0)
        total = total + (own + other) / 2
    return F.sqrt(F.greatest(F.lit(0.0), total))


def judge(docs: DataFrame, references: list[dict]) -> DataFrame:
    """Add the base counts, ``base_failed``, both distances and ``kept``.

    A text fails the base rules with fewer than 50 words or if repeated three-word windows cover
    more than half of its words. Otherwise it is kept if its nearest language is near enough in
    characters and in common words. Without references only the base rules decide.
    """
    vocabulary = sorted({w for r in references for w in r["words"]})
    text = F.coalesce("text", F.lit(""))
    common = F.filter(F.transform("words", F.lower), lambda w: w.isin(vocabulary)) if vocabulary else F.array()
    counted = with_counts(docs).withColumns(
        {"_chars": F.greatest(F.length(text), F.lit(1)), "_common": common, **{f"_{k}": c for k, c in _class_counts(text).items()}}
    )
    seen = F.size("_common")
    counted = counted.withColumn(
        "_seen",
        F.transform(F.array(*map(F.lit, vocabulary)), lambda w: seen - F.size(F.array_remove("_common", w)))
        if vocabulary
        else F.array().cast("array<int>"),
    )
    words = F.greatest(F.col("n_words"), F.lit(1))
    by_class = [_divergence([(F.col(f"_{k}") / F.col("_chars"), q) for k, q in r["classes"].items()]) for r in references]
    by_word = [
        _divergence([(F.get("_seen", F.lit(vocabulary.index(w))) / words, q) for w, q in r["words"].items()])
        for r in references
    ]
    base_failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return (
        counted.withColumns(
            {
                "base_failed": base_failed,
                "character_distance": F.array_min(F.array(*by_class)) if references else F.lit(0.0),
                "word_distance": F.array_min(F.array(*by_word)) if references else F.lit(0.0),
            }
        )
        .withColumn(
            "kept",
            ~F.col("base_failed")
            & (F.col("character_distance") <= CHARACTER_DISTANCE)
            & (F.col("word_distance") <= WORD_DISTANCE),
        )
        .drop("words", "_chars", "_common", "_seen", *[f"_{k}" for k in CLASSES])
    )


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts, distances and verdict of every document."""
    docs = read(spark, tables_dir, "documents")
    judged = judge(docs.select("doc_id", "text"), language_references(docs.select("text", "lang")))
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return judged.select("doc_id", *counts, "base_failed", "kept", "character_distance", "word_distance")
