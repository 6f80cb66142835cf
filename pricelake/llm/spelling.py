"""Group the spelling variants of a corpus's words: words one letter apart, under the commonest form.

Words are looked up through grams of variable length. A dictionary lists the short grams that many
words share; wherever such a gram occurs, it is lengthened by the letters that follow until it is
rare or four characters long. One changed letter can touch only the grams that cover it, and how
many those are is known for each word. So of any two near words, one of the first few grams of
either, rarest first, is found in both: only those few lists are merged, and each pair that they
give is verified.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelake.session import materialize

LETTERS = re.compile("[A-Za-zÀ-ÿ]+")
LEAST_LENGTH, LEAST_COUNT = 5, 3
SHORTEST, LONGEST = 2, 4
# A gram in more words than this is lengthened.
COMMON = 50
_FLUSH = 200_000


def lower(run: str) -> str:
    """A-Z in lower case; other letters as they are."""
    return run.lower() if run.isascii() else re.sub("[A-Z]+", lambda m: m[0].lower(), run)


def count_words(docs: DataFrame, least_length: int = LEAST_LENGTH, least_count: int = LEAST_COUNT) -> DataFrame:
    """(word, n): every run of letters in ``text``, lower-cased, and how often it occurs.

    Counts are summed inside each task first. Null texts have no words.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: Counter[str] = Counter()
        for batch in batches:
            for text in batch["text"]:
                for run, n in Counter(LETTERS.findall(text or "")).items():
                    if len(run) >= least_length:
                        seen[lower(run)] += n
                if len(seen) > _FLUSH:
                    yield pd.DataFrame({"word": seen.keys(), "n": seen.values()})
                    seen.clear()
        if seen:
            yield pd.DataFrame({"word": seen.keys(), "n": seen.values()})

    counted = docs.select("text").mapInPandas(count, "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count)


def common_grams(words: DataFrame, common: int = COMMON) -> dict[str, int]:
    """Grams of two and three characters that more than ``common`` words start or contain, and how many do.

    Words carry a mark before and after them. The alphabet bounds the result: its letters and the
    marks form at most 92 + 92 squared pairs and 92 cubed triples, whatever the number of words.
    """
    marked = F.concat(F.lit("^"), "word", F.lit("$"))
    starts = F.explode(F.sequence(F.lit(1), F.length("word") + 1))
    rows = words.select(marked.alias("w"), starts.alias("at"))
    grams = rows.select(F.explode(F.array(*[F.substring("w", F.col("at"), F.lit(k)) for k in range(SHORTEST, LONGEST)])).alias("gram"))
    return dict(map(tuple, grams.groupBy("gram").count().where(F.col("count") > common).collect()))


def variable_grams(word: str, common: dict[str, int]) -> list[str]:
    """One gram for each place in the marked word: lengthened while it is common."""
    word = f"^{word}$"
    grams = []
    for at in range(len(word) - 1):
        size = SHORTEST
        while size < LONGEST and at + size < len(word) and word[at : at + size] in common:
            size += 1
        grams.append(word[at : at + size])
    return grams


def affected(grams: list[str]) -> int:
    """The most grams that one inserted, deleted or replaced letter can change: those that cover one place."""
    return max(sum(len(grams[at - back]) > back for back in range(min(at + 1, LONGEST))) for at in range(len(grams)))


def probes(word: str, common: dict[str, int]) -> list[tuple[int, str]]:
    """(place, gram) of the rarest grams, one more than a changed letter can affect.

    The order depends on the grams' text alone, so near words agree about which shared gram is first.
    """
    grams = variable_grams(word, common)
    rarity = [(min(common.get(g[:3], 0), common.get(g[-3:], 0)) if len(g) == LONGEST else common.get(g, 0), g, at) for at, g in enumerate(grams)]
    return [(at, g) for _, g, at in sorted(rarity)[: affected(grams) + 1]]


def near_words(words: DataFrame, common: int = COMMON) -> DataFrame:
    """(a, b), both ways round: words that differ by exactly one inserted, deleted or replaced letter.

    Words need at least ``LEAST_LENGTH`` letters: shorter ones may share no gram with a near word.
    """
    frequent = words.sparkSession.sparkContext.broadcast(common_grams(words, common))

    def index(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [(len(w), at, g, w) for w in batch["word"] for at, g in probes(w, frequent.value)]
            yield pd.DataFrame(rows, columns=["length", "at", "gram", "word"])

    lists = materialize(words.select("word").mapInPandas(index, "length int, at int, gram string, word string"))
    key = ["length", "at", "gram"]
    # A longer word meets shorter ones at the same place before its extra letter and one place earlier after it.
    longer = lists.select(F.col("length") - 1, F.explode(F.array("at", F.col("at") - 1)), "gram", F.col("word").alias("b"))
    same = lists.withColumnRenamed("word", "b")
    one_apart = F.levenshtein("a", "b", 1) == 1
    found = lists.withColumnRenamed("word", "a").join(same.union(longer).toDF(*key, "b"), key).where(
        ((F.length("a") < F.length("b")) | (F.col("a") < F.col("b"))) & one_apart
    )
    pairs = found.select("a", "b").distinct()
    return pairs.union(pairs.select("b", "a"))


def variant_forms(words: DataFrame, ratio: int = 2) -> DataFrame:
    """One row per word of ``words`` (word, n): word, form, root, n, n_near and form_n.

    ``form`` is the near word that occurs most often (ties: first in code point order), if it occurs
    at least ``ratio`` times as often as the word; ``root`` is where forms lead in the end, or the
    word itself. An empty table gives an empty result.
    """
    words = materialize(words)
    near = near_words(words)
    other = words.select(F.col("word").alias("b"), F.col("n").alias("m"))
    # Of equally frequent words the smallest wins.
    top = near.join(other, "b").groupBy("a").agg(
        F.count(F.lit(1)).alias("n_near"), F.min_by(F.struct("b", "m"), F.struct(-F.col("m"), F.col("b"))).alias("top"))
    formed = words.join(top.withColumnRenamed("a", "word"), "word", "left")
    wins = F.col("top.m") >= ratio * F.col("n")
    formed = materialize(formed.select(
        "word", F.when(wins, F.col("top.b")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(wins, F.col("top.m")).alias("form_n")))
    return formed.join(_roots(formed), "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def _roots(formed: DataFrame) -> DataFrame:
    """(word, root) of the words that have a form; each round doubles how far a word sees."""
    root = materialize(formed.where("form IS NOT NULL").select("word", F.col("form").alias("root")))
    while True:
        further = root.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = materialize(root.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        if moved.where("moved").isEmpty():
            return moved.drop("moved")
        root = moved.drop("moved")


def spelling_variants(docs: DataFrame) -> DataFrame:
    """Forms and roots of the words of a corpus; ``docs`` needs ``text``. See ``variant_forms``."""
    return variant_forms(count_words(docs))
