"""Spelling variants against a plain comparison of all words, on texts made up here."""

import collections
import random
import re

from pricelake.llm import spelling


def _one_apart(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def _texts():
    """Words over few letters, so that grams repeat within words and nearly all grams are common."""
    draw = random.Random(2)
    words = ["".join(draw.choice("abÀé") for _ in range(draw.randint(3, 9))) for _ in range(500)]
    words += ["aaaaa", "aaaaaa", "aaaaaaa", "Größe", "GrÖße", "größe", "a" * 3000, "a" * 2999]
    return [" ".join(draw.choices(words, k=40)) for _ in range(300)] + [" ".join(words[-8:])] * 3 + [None, "", "1 2 3 §", "aaaaa-aaaaa_aaaaa"]


def test_variants_equal_a_plain_comparison(spark):
    texts = _texts()
    counts = collections.Counter(
        "".join(c.lower() if c < "\x80" else c for c in w) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    n = {w: k for w, k in counts.items() if len(w) >= 5 and k >= 3}
    near = {a: [b for b in n if abs(len(a) - len(b)) < 2 and _one_apart(a, b)] for a in n}
    form = {a: min(near[a], key=lambda b: (-n[b], b), default=None) for a in n}
    form = {a: b if b and n[b] >= 2 * n[a] else None for a, b in form.items()}

    def root(a):
        return root(form[a]) if form[a] else a

    docs = spark.createDataFrame([(t, i) for i, t in enumerate(texts)], "text string, n int")
    rows = spelling.spelling_variants(docs).collect()
    assert {tuple(r) for r in rows} == {(a, form[a], root(a), n[a], len(near[a]), n.get(form[a])) for a in n}
    assert len(rows) == len(n) and any(form.values())
    assert spelling.spelling_variants(docs.limit(0)).count() == 0


def test_a_changed_letter_affects_no_more_grams_than_stated():
    draw = random.Random(4)
    common = {"".join(draw.choice("abc^$") for _ in range(k)): 99 for k in (2, 3) for _ in range(60)}
    for _ in range(500):
        a = "".join(draw.choice("abc") for _ in range(draw.randint(5, 12)))
        at = draw.randrange(len(a))
        b = a[:at] + draw.choice(["", "a", "b"]) + a[at + 1 :]
        grams = spelling.variable_grams(a, common)
        kept = collections.Counter(grams) & collections.Counter(spelling.variable_grams(b, common))
        assert sum(kept.values()) >= len(grams) - spelling.affected(grams) >= 1
