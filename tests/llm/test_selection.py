"""Mixing, sharding, near duplicates, leaks and quality on small tables made up here."""

import collections
import random
import re

import numpy as np

from pricelake.llm import chat, decontaminate, mixing, near_dups, quality, sharding
from pricelake.llm.shingles import shingle_set

DOCS = "doc_id long, text string, lang string, source string"


def _prose(seed, n):
    draw = random.Random(seed)
    return " ".join("".join(draw.choice("abcdeilnorst") for _ in range(draw.randint(2, 8))) for _ in range(n))


def _corpus(spark):
    """Plain, copied, altered, empty, missing and repeated texts; a missing source and language."""
    rows = [(k, _prose(k, 20 + 7 * k), "en", f"s{k % 4}") for k in range(24)]
    rows += [(100 + k, rows[k][1], "en", "s0") for k in range(4)]
    for k in range(8):
        words = rows[20][1].split()
        words[10 * k] = "altered"
        rows.append((200 + k, " ".join(words), "en", None))
    rows += [(300, "", "en", "s1"), (301, None, None, "s1"), (302, " \n\t", None, None), (303, "one two", "en", "s2"),
             (304, "One  TWO", "en", "s2"), (305, "a " * 400, "en", "s3"), (305, "a " * 400, "en", "s3")]
    return spark.createDataFrame(rows, DOCS)


def test_mix_meets_every_target(spark):
    docs = _corpus(spark).withColumn("place", mixing.F.lit(7))  # a column named as an internal one
    sized = docs.select("doc_id", "source", mixing.word_count(mixing.F.col("text")).alias("size"))
    rows = mixing.mix(sized).collect()
    total = sum(r["size"] for r in rows)
    by = collections.defaultdict(list)
    for r in rows:
        assert 0 <= r["taken"] <= 3 * r["size"]
        by[r["source"]].append(r)
    for part in by.values():
        assert abs(sum(r["taken"] for r in part) - part[0]["target"]) <= 1
        assert part[0]["target"] <= 3 * part[0]["source_size"] + 1e-6
    assert abs(sum(p[0]["target"] for p in by.values()) - total) < 1e-6
    assert sorted(rows) == sorted(mixing.mix(sized).collect())
    assert mixing.mix_documents(docs).columns == docs.columns
    assert mixing.mix_documents(docs.limit(0)).count() == 0


def test_shards_are_even_and_keep_groups(spark):
    docs = _corpus(spark)
    rows = sharding.assign_shards(sharding.measured(docs), 3).collect()
    assert len(rows) == docs.count()
    sizes, slots, homes = collections.Counter(), collections.defaultdict(list), collections.defaultdict(set)
    for r in rows:
        sizes[r["shard"]] += r["size"]
        slots[r["shard"]].append(r["slot"])
        homes[r["text_hash"]].add(r["shard"])
    assert max(sizes.values()) < 1.05 * min(sizes.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(len(h) == 1 for h in homes.values())
    assert sharding.shard_documents(docs.limit(0)).count() == 0


def test_best_fit_takes_the_tightest_shard():
    assert sharding.pack({"a": 7, "b": 5, "c": 3, "d": 5}, 10) == [["a", "c"], ["b", "d"]]


def test_near_duplicates_equal_brute_force(spark):
    docs = _corpus(spark)
    texts = {r["doc_id"]: r["text"] for r in docs.collect()}
    sets = {i: set(shingle_set(t).tolist()) for i, t in texts.items()}
    group = {i: i for i in texts}
    for _ in texts:
        for a in texts:
            for b in texts:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    for r in near_dups.near_duplicates(docs).collect():
        assert (r["n_shingles"], r["component_id"]) == (len(sets[r["doc_id"]]), group[r["doc_id"]])
        assert r["kept"] == (r["doc_id"] == r["component_id"])
    assert near_dups.near_duplicates(docs.limit(0)).count() == 0


def test_leaks_tolerate_replaced_words(spark):
    items = spark.createDataFrame([(1, _prose(900, 30)), (2, _prose(901, 40)), (3, "too short"), (4, None), (5, "what is the capital of Utopia"), (6, "?")], "item_id long, text string")
    words = _prose(900, 30).split()
    words[4] = words[15] = words[22] = "replaced"
    leaked = [(1000, _prose(7, 50) + " " + " ".join(words).upper() + ". " + _prose(8, 9), "en", "s"), (1001, _prose(901, 40), "en", "s"),
              (1002, _prose(9, 30) + " What is the capital of Utopia? " + _prose(10, 5), "en", "s"), (1003, "what is the capital of", "en", "s"),
              (1004, "Too short!", "en", "s"), (1005, "this is too short a text", "en", "s"), (None, _prose(901, 40), "en", "s")]
    docs = _corpus(spark).union(spark.createDataFrame(leaked, DOCS))
    found = {(r["doc_id"], r["item_id"]) for r in decontaminate.find_leaks(docs, items).collect()}
    assert found == {(1000, 1), (1001, 2), (1002, 5), (1004, 3), (None, 2)}
    clean = decontaminate.drop_leaks(docs, items)
    assert clean.columns == docs.columns and clean.count() == docs.count() - 5


def test_long_items_match_passages_and_not_their_topic(spark):
    # Made-up texts whose commonest word is every fifth: any two of them share many words along some alignment.
    draw = random.Random(6)
    prose = lambda n: [f"w{int(draw.paretovariate(0.3))}" for _ in range(n)]
    item = prose(400)
    docs = [(k, " ".join(prose(300))) for k in range(60)]
    docs += [(100 + k, " ".join(prose(80) + item[25 * k : 25 * k + 13] + prose(80))) for k in range(15)]
    found = decontaminate.find_leaks(
        spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame([(1, " ".join(item))], "item_id long, text string"))
    assert {r["doc_id"] for r in found.collect()} == {100 + k for k in range(15)}


def test_every_passage_above_the_threshold_is_found(spark):
    # Made-up items of 15 to 59 words, each copied with up to two thirds of its words replaced at random.
    draw = random.Random(11)
    items = {k: _prose(1000 + k, 15 + k % 45).split() for k in range(180)}
    docs, expected = [], set()
    for percent in (20, 30, 40, 65):
        for k, words in items.items():
            copy = [f"new{draw.randrange(10**9)}" if draw.random() < percent / 100 else w for w in words]
            same = [a == b for a, b in zip(copy, words)]
            most = max(sum(same[i : i + 22]) for i in range(max(1, len(same) - 21)))
            docs.append((1000 * percent + k, " ".join(["before", *copy, "after"])))
            if most >= 13 or len(words) < 22 and 100 * most >= 60 * len(words):
                expected.add((1000 * percent + k, k))
    docs = spark.createDataFrame(docs, "doc_id long, text string")
    benchmark = spark.createDataFrame([(k, " ".join(w)) for k, w in items.items()], "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]) for r in decontaminate.find_leaks(docs, benchmark).collect()}
    by_share = {p: sum(d // 1000 == p for d, _ in expected - found) for p in (20, 30, 40, 65)}
    assert found == expected, f"missed by percentage replaced: {by_share} of {len(expected)}"


def test_quality_counts_equal_brute_force(spark):
    docs = _corpus(spark).union(spark.createDataFrame([(400, "x y z x y z #\nq\nq\n\n\nq |", "en", "s")], DOCS))
    for r in quality.with_counts(docs).collect():
        text = r["text"] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = list(zip(words, words[1:], words[2:]))
        seen = collections.Counter(windows)
        covered = {i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(3)}
        lines = [x for x in text.split("\n") if x.strip(" \t\x0b\x0c\r")]
        assert (r["n_words"], r["n_repeat_words"], r["n_dup_lines"]) == (len(words), len(covered), len(lines) - len(set(lines)))
        assert (r["word_chars"], r["n_symbols"]) == (sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"))
    judged = quality.judge(docs, quality.language_references(docs)).collect()
    assert not any(r["kept"] for r in judged if r["base_failed"])


def test_only_maximal_conversations_remain(spark):
    # Made-up chats: 1 begins 2, 3 repeats 2, 4 differs in its answer, 5 has missing fields.
    rows = [(1, 0, "user", "a"), (2, 0, "user", "a"), (2, 1, "assistant", "b"), (3, 0, "user", "a"), (3, 1, "assistant", "b"),
            (4, 0, "user", "a"), (4, 1, "assistant", "c"), (5, None, None, None)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    assert {r[0] for r in chat.maximal_conversations(turns).collect()} == {2, 4, 5}
    texts = {r["conv_id"]: r["text"] for r in chat.render(turns).collect()}
    assert texts[2] == "<|user|>\na<|end|>\n<|assistant|>\nb<|end|>\n"
    assert texts[5] == "<|unknown|>\n<|end|>\n"


def test_turns_logged_twice_count_once(spark):
    # Made-up chats: 1 begins 2 and has its turn twice; 3 has two turns that differ only in a missing role.
    rows = [(1, 0, "user", "a"), (1, 0, "user", "a"), (2, 0, "user", "a"), (2, 1, "assistant", "b"), (2, 1, "assistant", "b"),
            (3, 0, None, "a"), (3, 0, "unknown", "a")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    assert {r[0] for r in chat.maximal_conversations(turns).collect()} == {2, 3}
    texts = {r["conv_id"]: (r["n_turns"], r["text"]) for r in chat.render(turns).collect()}
    assert texts[2] == (2, "<|user|>\na<|end|>\n<|assistant|>\nb<|end|>\n")
    assert texts[3][0] == 2


def test_sketches_estimate_similarity():
    from pricelake.llm.shingles import superminhash

    items = np.random.default_rng(1).integers(0, 2**63, 300).astype(np.uint64)
    with np.errstate(over="ignore"):
        a, b = superminhash([items[:200], items[50:250]], 512)
    assert abs((a == b).mean() - 150 / 250) < 0.08
