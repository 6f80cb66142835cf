"""Count the tokens of texts under a sentencepiece model.

In a model whose pieces never cross a space, every space starts a token of its own, so a text's
count is the sum over its space-separated words. Which vocabulary entries are words that encode
to exactly one token is proved once per worker; these are counted by look-up, and only the
remaining words are merged by the library.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import pandas as pd
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelake.llm.tables import read

MODEL = "piece_bpe_32k.model"
CONTEXT = 4096
SPACE = "▁"
_REMEMBERED, _LONGEST = 500_000, 64


class WordCounts(dict):
    """Tokens of a word after a space. Holds at most 500,000 words beyond the whole tokens."""

    def __init__(self, model: bytes):
        self.encoder = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = [self.encoder.id_to_piece(i) for i in range(self.encoder.get_piece_size())]
        self.separable = not any(SPACE in p.lstrip(SPACE) for p in pieces)
        words = [p[1:] for p in pieces if p.startswith(SPACE) and len(p) > 1 and SPACE not in p[1:]]
        self.whole = {w: 1 for w, ids in zip(words, self.encoder.encode(words, num_threads=1)) if len(ids) == 1}
        self.whole[""] = 1  # a last space without a word
        super().__init__(self.whole)

    def __missing__(self, word: str) -> int:
        count = len(self.encoder.encode(word))
        if len(word) <= _LONGEST:
            if len(self) > _REMEMBERED + len(self.whole):
                self.clear()
                self.update(self.whole)
            self[word] = count
        return count

    def of(self, text: str | None) -> int:
        if not text:
            return 0
        if not self.separable:
            return len(self.encoder.encode(text))
        text = text.replace(SPACE, " ")
        if text[0] == " " or text[-1] == " " or "  " in text:
            # A run of spaces belongs to the word after it; the first space is the implied one.
            words = [w[1:] for w in re.findall(" +[^ ]*", " " + text)]
        else:
            words = text.split(" ")
        return sum(map(self.__getitem__, words))


def token_count(text: Column, model_path: str) -> Column:
    """Tokens of a text, without begin, end or added special tokens; 0 for null and empty texts.

    The model file is read here and sent along, so executors need no copy of it.
    """
    with open(model_path, "rb") as f:
        model = f.read()

    @F.pandas_udf("long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counts = WordCounts(model)
        for texts in batches:
            yield pd.Series([counts.of(t) for t in texts], dtype="int64")

    return count(text)


def document_tokens(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a 4096-token context."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], MODEL)
    return (
        read(spark, tables_dir, "documents")
        .select(
            "doc_id",
            F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
            token_count(F.col("text"), path).alias("n_tokens"),
        )
        .withColumn("over_limit", F.col("n_tokens") > CONTEXT)
    )
