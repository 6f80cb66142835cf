"""Extract the main text of web pages.

Boosted trees judge every block element of a page by its text density, names, depth and siblings.
Decoding then picks the most likely set of main elements in which no main element lies inside
one that is not: a menu inside an article can go, a paragraph inside a comment cannot stay.
"""

from __future__ import annotations

import random
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelake.llm.boosting import Trees
from pricelake.llm.dom import Page
from pricelake.llm.tables import read

TRAINING_PAGES = 1200
_PAGES = 200

# Names that pages give to their main parts and to everything around them.
MAIN_NAMES = "article content entry main post story text body page prose".split()
OTHER_NAMES = {
    "nav": "nav navigation menu breadcrumb breadcrumbs toc pagination links tabs".split(),
    "header": "header masthead banner topbar logo branding".split(),
    "footer": "footer copyright legal imprint colophon bottom".split(),
    "aside": "sidebar aside related widget recommended popular trending teaser promo".split(),
    "div": (
        "ad ads advert advertisement sponsored sponsor cookie cookies consent notice gdpr privacy alert popup modal "
        "overlay newsletter subscribe signup share social"
    ).split(),
    "section": "comments comment replies reply discussion disqus respond reviews feedback".split(),
    "form": "form search login contact poll survey".split(),
}


def training_page(seed: int) -> str:
    """A page made up for training; ``data-wanted`` marks elements as main text (1) or not (0).

    The surroundings vary in kind, place, naming and length, and some pages name nothing.
    """
    draw = random.Random(seed)
    word = lambda: "".join(draw.choice("aeiounrstlmd") for _ in range(draw.randint(2, 9)))
    words = lambda a, b: " ".join(word() for _ in range(draw.randint(a, b)))
    sentences = lambda a, b: " ".join(words(4, 18).capitalize() + draw.choice(".,.?") for _ in range(draw.randint(a, b)))
    named = draw.random() < 0.85

    def name(names: list[str]) -> str:
        if not named or draw.random() < 0.15:
            return ""
        return f' {draw.choice(["class", "id"])}="{draw.choice(["", "", "site-", "page-", "c-"])}{draw.choice(names)}"'

    def other(kind: str) -> str:
        tag = kind if draw.random() < 0.7 else "div"
        if kind == "nav" or (kind in ("header", "footer", "aside") and draw.random() < 0.5):
            inner = "<ul>" + "".join(f'<li><a href="#">{words(1, 4)}</a></li>' for _ in range(draw.randint(2, 12))) + "</ul>"
        elif kind == "section":
            inner = "".join(f"<div{name(['comment', 'reply'])}><p>{sentences(1, 4)}</p></div>" for _ in range(draw.randint(1, 6)))
        elif kind == "form":
            inner = f"<label>{words(1, 4)}</label><input><button>{word()}</button><p>{sentences(1, 1)}</p>"
        else:
            inner = draw.choice(["", f"<h3>{words(1, 4)}</h3>"]) + draw.choice([sentences(1, 3), f"<p>{sentences(1, 3)}</p>"])
        return f'<{tag} data-wanted="0"{name(OTHER_NAMES[kind])}>{inner}</{tag}>'

    def block() -> str:
        kind = draw.random()
        if kind < 0.15:  # unclosed, as many pages have it
            return f"<p><b>{words(2, 20)}<br>"
        if kind < 0.3:  # one short line
            return f"<p>{words(1, 12)}</p>"
        if kind < 0.8:
            return f"<p>{sentences(1, 9)}</p>"
        if kind < 0.88:
            return f"<h2>{words(2, 8)}</h2>"
        if kind < 0.95:
            return "<ul>" + "".join(f"<li>{sentences(1, 2)}</li>" for _ in range(draw.randint(2, 5))) + "</ul>"
        return f"<blockquote><p>{sentences(1, 3)}</p></blockquote>"

    others = lambda most: "".join(other(draw.choice([*OTHER_NAMES])) for _ in range(draw.randint(0, most)))
    parts = [block() for _ in range(draw.choice([0, 1, 1, 1, 2, 2, 3, 8, 16, 30]))]
    if draw.random() < 0.5:
        parts.insert(draw.randint(0, len(parts)), other(draw.choice([*OTHER_NAMES])))
    tag = draw.choice(["article", "article", "main", "div", "section"])
    main = f'<{tag}{name(MAIN_NAMES)}><h1>{words(2, 12)}</h1>{"".join(parts)}{others(1)}</{tag}>'
    if draw.random() < 0.5:
        main = f"<div{name(['wrapper', 'container', 'content', 'row'])}>{others(1)}{main}{others(2)}</div>"
    return f"<html><body>{others(4)}{main}{others(4)}</body></html>"


class Extractor:
    """Weighs the names of elements by their log-odds and scores elements with the trees."""

    def __init__(self, pages: int = TRAINING_PAGES):
        made = [Page(training_page(seed)) for seed in range(pages)]
        wanted = []
        for page in made:
            own = [1]
            for i in range(1, len(page.parent)):
                own.append(0 if page.wanted[i] == "0" else own[page.parent[i]])
            wanted.append(np.array(own))
        seen = [Counter(), Counter()]
        for page, own in zip(made, wanted):
            for tokens, label in zip(page.tokens, own):
                seen[label].update(tokens)
        sizes = [sum(int((own == k).sum()) for own in wanted) for k in (0, 1)]
        self.odds = {
            t: float(np.log((seen[1][t] + 1) / sizes[1]) - np.log((seen[0][t] + 1) / sizes[0])) for t in seen[0] | seen[1]
        }
        self.trees = Trees.fit(np.concatenate([p.features(self.odds) for p in made]), np.concatenate(wanted))

    def texts(self, html: list[str | None]) -> list[str]:
        pages = [Page(h) for h in html]
        if not pages:
            return []
        scores = self.trees.score(np.concatenate([p.features(self.odds) for p in pages]))
        ends = np.cumsum([len(p.parent) for p in pages])
        return [p.text(choose(p.parent, s)) for p, s in zip(pages, np.split(scores, ends[:-1]))]


def choose(parent: list[int], score: np.ndarray) -> np.ndarray:
    """The likeliest choice of main elements in which every main element's parent is one too.

    ``score`` holds log-odds, so leaving out a whole subtree scores 0 and keeping an element its
    log-odds plus the best of each child. The root is always kept.
    """
    best = score.astype(float)
    for i in range(len(parent) - 1, 0, -1):
        best[parent[i]] += max(0.0, best[i])
    keep = np.ones(len(parent), bool)
    for i in range(1, len(parent)):
        keep[i] = keep[parent[i]] and best[i] > 0
    return keep


def extract(pages: DataFrame, extractor: Extractor) -> DataFrame:
    """Add ``text``: the main text of ``html``, one line per block; empty for null or no text."""
    shared = pages.sparkSession.sparkContext.broadcast(extractor)

    @F.pandas_udf("string")
    def text(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            found: list[str] = []
            for at in range(0, len(batch), _PAGES):
                found += shared.value.texts(batch.iloc[at : at + _PAGES].tolist())
            yield pd.Series(found, dtype=object)

    return pages.withColumn("text", text("html"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every page."""
    pages = read(spark, tables_dir, "pages").select("page_id", "url", "html")
    return extract(pages, Extractor()).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
