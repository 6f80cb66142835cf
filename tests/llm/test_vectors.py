"""Near vectors and hard negatives against plain comparisons of all rows, on vectors made up here."""

import math

import numpy as np

from pricelake.llm import hard_negatives, vector_dups
from pricelake.llm.cover_tree import CoverTree, Window

VECTORS = "vec_id long, label int, embedding array<float>, angle int"


def _vectors():
    """Loose and tight groups, copies, scaled copies and unusable vectors; a column named as an internal one."""
    draw = np.random.default_rng(3)
    rows = []
    # The widest group straddles the threshold: its members are 0 to 25 degrees from the middle.
    for n, widest in ((60, 8), (80, 25), (30, 3), (200, 90)):
        middle = draw.standard_normal(32)
        middle /= np.linalg.norm(middle)
        for _ in range(n):
            off = draw.standard_normal(32)
            off -= middle * (off @ middle)
            angle = math.radians(widest * draw.random())
            rows.append(math.cos(angle) * middle + math.sin(angle) * off / np.linalg.norm(off))
    rows += [rows[0], rows[0], rows[1] * 7, rows[2] * 1e-3]
    rows = [[float(np.float32(x)) for x in r] for r in rows]
    rows += [None, [0.0] * 32, [None, *rows[0][1:]], [math.nan, *rows[0][1:]], [math.inf, *rows[0][1:]], rows[0][:31], []]
    return [(3 * i + 1, i * i % 5 if i % 11 else None, r, 0) for i, r in enumerate(rows)]


def _usable(vec):
    return bool(vec) and all(x is not None and math.isfinite(x) for x in vec)


def test_links_equal_a_plain_comparison(spark):
    data = _vectors()
    good = {i: np.array(v) / np.linalg.norm(v) for i, _, v, _ in data if _usable(v) and any(v)}
    near = {i: {j for j in good if i != j and len(good[i]) == len(good[j]) and good[i] @ good[j] >= 0.95} for i in good}
    group = {i: i for i, *_ in data}
    for _ in data:
        group = {i: min([group[i], *(group[j] for j in near.get(i, ()))]) for i in group}
    rows = vector_dups.near_vectors(spark.createDataFrame(data + data[5:9], VECTORS)).collect()
    assert len(rows) == len(data)
    for r in rows:
        i = r["vec_id"]
        assert (r["n_links"], r["component_id"], r["kept"]) == (len(near.get(i, ())), group[i], group[i] == i)
    assert vector_dups.near_vectors(spark.createDataFrame([], VECTORS)).count() == 0


def test_hard_negatives_equal_a_plain_search(spark):
    data = _vectors()
    rows = {i: (label, np.floor(256 * np.array(v)).astype(int)) for i, label, v, _ in data if label is not None and _usable(v)}
    expected = set()
    for a, (label, q) in rows.items():
        if a % 10 == 0:
            score = {i: int(q @ v) for i, (_, v) in rows.items() if i != a and len(v) == len(q)}
            ranked = sorted(score, key=lambda i: (-score[i], i))
            for p in [i for i in ranked if rows[i][0] == label][:5]:
                window = [i for i in ranked if rows[i][0] != label and 30 * score[p] <= 100 * score[i] <= 90 * score[p]]
                expected |= {(a, p, k + 1, i, score[p], score[i]) for k, i in enumerate(window[:10])}
    vectors = spark.createDataFrame(data + data[:40], VECTORS)
    mined = hard_negatives.mine(vectors, hard_negatives.F.col("vec_id") % 10 == 0).collect()
    assert len(mined) == len(expected) and {tuple(r) for r in mined} == expected
    assert hard_negatives.mine(vectors.limit(0), hard_negatives.F.col("vec_id") % 10 == 0).count() == 0


def test_cover_tree_opens_few_nodes_of_tight_groups():
    draw = np.random.default_rng(5)
    centres = 200 * draw.standard_normal((40, 16))
    points = np.rint(np.repeat(centres, 50, axis=0) + draw.standard_normal((2000, 16)))
    tree = CoverTree.build(np.arange(2000), np.zeros(2000, int), points)
    assert sorted(tree.ids) == list(range(2000))
    scored = []
    window = Window(-math.inf, math.inf, 10)
    offer = window.offer
    window.offer = lambda scores, ids: (scored.append(len(ids)), offer(scores, ids))
    tree.search(points[7], 0, True, -1, [window])
    order = np.lexsort((np.arange(2000), -(points @ points[7])))
    assert list(window.ids) == list(order[:10])
    assert sum(scored) < 600


def test_many_searches_at_once_equal_single_ones():
    draw = np.random.default_rng(7)
    points = np.rint(np.concatenate([100 * draw.standard_normal((400, 8)), np.repeat(50 * draw.standard_normal((5, 8)), 40, axis=0)]))
    ids, labels = draw.permutation(600), draw.integers(0, 3, 600)
    tree = CoverTree.build(ids, labels, points)
    low, high = np.tile([-math.inf, 3000.0, math.inf], (600, 1)), np.tile([math.inf, 9000.0, -math.inf], (600, 1))
    for same in (True, False):
        query, window, found, scores = tree.search_many(points, labels, same, ids, low, high, 6)
        for q in range(0, 600, 7):
            for w in range(3):
                one = Window(low[q, w], high[q, w], 6)
                tree.search(points[q], labels[q], same, ids[q], [one])
                mine = (query == q) & (window == w)
                assert list(found[mine]) == list(one.ids) and list(scores[mine]) == list(one.scores)


def test_anchors_are_never_copied_for_all_trees_into_a_broadcast(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "TREE_ROWS", 16)
    draw = np.random.default_rng(9)
    rows = [(i, i % 3, [float(x) for x in draw.standard_normal(8)], 0) for i in range(200)]
    vectors = hard_negatives._prepared(spark.createDataFrame(rows, VECTORS), 256)
    windows = hard_negatives.F.expr("array(struct(double('-infinity') AS low, double('infinity') AS high))")
    found = hard_negatives._visit(vectors.withColumn("windows", windows), hard_negatives._trees(vectors), True, 5)
    assert found.count() > 0
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()
