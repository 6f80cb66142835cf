"""Token counts, languages, toxicity and page texts on small texts made up here."""

import os
import random

import numpy as np
import sentencepiece

from pricelake.llm import html_text, language_id, token_counts, toxicity
from pricelake.llm.crf import Scorer, Tagger
from pricelake.llm.dom import Page

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], token_counts.MODEL)


def test_token_counts_equal_the_library():
    with open(MODEL, "rb") as f:
        counts = token_counts.WordCounts(f.read())
    encoder = sentencepiece.SentencePieceProcessor(model_file=MODEL)
    draw = random.Random(3)
    texts = ["", " ", "  a", "a  b ", "a\n b\t", "▁x ▁", "<s> </s> <0x0A>", "日本 語😀", "x" * 5000, "The quick, brown fox."]
    texts += ["".join(draw.choice("ab é▁\n<7") for _ in range(draw.randint(1, 40))) for _ in range(500)]
    for text in texts:
        assert counts.of(text) == len(encoder.encode(text)), text
    assert counts.of(None) == 0


def _words(draw, letters, n):
    return " ".join("".join(draw.choice(letters) for _ in range(draw.randint(3, 7))) for _ in range(n))


def test_languages_are_told_apart(spark):
    draw = random.Random(5)
    rows = [(k, _words(draw, *(("aeknst", 60) if k % 2 else ("ioumrl", 60))), "xx" if k % 2 else "yy") for k in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language_id.fit_languages(docs.where("doc_id < 150"))
    found = language_id.identify(docs.where("doc_id >= 150"), model).collect()
    assert all(r["lang_pred"] == r["lang"] for r in found)
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "12 !"), (4, "q")], "doc_id long, text string")
    assert [r["lang_pred"] for r in language_id.identify(odd, model).orderBy("doc_id").collect()][:3] == ["und"] * 3
    assert language_id.fit_languages(docs.limit(0)) is None


def test_toxic_words_are_found_in_unseen_texts(spark):
    draw = random.Random(6)
    rows, labels = [], []
    for k in range(400):
        words = _words(draw, "aeiknorst", 40).split()
        if k % 4 == 0:
            words.insert(draw.randint(0, 40), draw.choice(["gruffle", "zimbok"]))  # made-up insults
        rows.append((k, " ".join(words)))
        labels.append((k, int(k % 4 == 0)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    known = spark.createDataFrame(labels, "doc_id long, toxic int")
    tagger = toxicity.fit_tagger(docs, known.where("doc_id < 300"))
    tagged = toxicity.tag_toxic(docs.where("doc_id >= 300"), tagger).collect()
    for r in tagged:
        if r["doc_id"] % 4 == 0:
            assert {r["text"][s["start"] : s["stop"]] for s in r["spans"]} & {"gruffle", "zimbok"}
    # Among random words, one may begin like toxic documents by chance.
    assert sum(r["predicted"] for r in tagged if r["doc_id"] % 4) <= 3
    odd = spark.createDataFrame([(1, None), (2, "")], "doc_id long, text string")
    assert [r["score"] for r in toxicity.tag_toxic(odd, tagger).collect()] == [0.0, 0.0]
    assert toxicity.fit_tagger(docs, known.limit(0)).weights == {}


def test_page_keeps_its_article_only():
    extractor = html_text.Extractor(400)
    page = (
        '<html><body><div class="cookie-notice"><p>We use cookies. Accept them now.</p></div><nav><a href="/">Home</a></nav>'
        "<article><h1>Title here</h1><p>First &amp; main\n  text of the article, long enough. It goes on.</p>"
        "<p>Second part, also long, with commas. Yes.</article>"
        '<section id="comments"><div class="comment"><p>I think this is great. Thanks!</p></div></section>'
        "<footer>&copy; us</footer><script>var t='</p>';</script></body></html>"
    )
    expected = "Title here\nFirst & main text of the article, long enough. It goes on.\nSecond part, also long, with commas. Yes."
    assert extractor.texts([page, None, "", "<p>a<p>b"]) == [expected, "", "", "a\nb"]


def test_text_after_an_open_head_or_an_empty_drawing_counts():
    text = lambda html: (page := Page(html)).text(np.ones(len(page.parent), bool))
    assert text("<html><head><title>T</title><style>p {}</style><body><p>a</p></body></html>") == "a"
    assert text("<head><meta charset=utf-8><title>T</title><p>a<p>b") == "a\nb"
    assert text('<div><svg viewBox="0 0 1 1"/>a <math/>b <svg><text>x</text><path/></svg>c</div>') == "a b c"


def test_broken_markup_and_formulas_keep_their_text():
    text = lambda html: (page := Page(html)).text(np.ones(len(page.parent), bool))
    assert text("<p>a<![foo[x]]>b<![if IE]>c<![endif]><![CDATA[x]]>d") == "abcd"
    assert [text(f"<p>a{end}") for end in ("<!-- never closed <p>b", "<![", "<![x")] == ["a"] * 3
    assert text("<p>a <math><mi>x</mi>=<mn>2</mn></math> b") == "a x=2 b"


def test_short_articles_keep_all_their_lines():
    extractor = html_text.Extractor()
    around = '<nav><a href="/">Home</a></nav><div class="ad">Buy this now.</div>{}<footer>&copy; us</footer>'
    pages = [around.format(f"<article><h1>A short title {k}</h1><p>{'word ' * k}end.</article>") for k in range(1, 15)]
    assert extractor.texts(pages) == [f"A short title {k}\n{'word ' * k}end." for k in range(1, 15)]


def test_scores_do_not_depend_on_the_texts_beside():
    scorer = Scorer(Tagger({"odd ": 2.0}, -1.0, np.array([[1.0, -1.0], [-0.5, 1.5]])))
    alone, beside = scorer.marginals(["an odd"])[0], scorer.marginals(["an odd", "a longer text beside it"])[0]
    assert np.allclose(alone, beside, rtol=1e-12)
