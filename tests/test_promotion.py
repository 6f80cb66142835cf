"""The most accurate model on unseen bars serves a symbol."""

import math
from datetime import datetime

import numpy as np
import pytest

from pricelake.plans import models, promotion
from pricelake.schemas import FEATURES, MODELS
from pricelake.sources import snapshots
from tests.conftest import data_dir
from tests.test_jobs import _sorted, _wh


def _plain_winners(window, fits, delivered):
    """Each symbol's winner, computed row by row."""
    winners = {}
    for symbol, rows in window.groupby("symbol"):
        test = rows.sort_values("bar_ts").tail(math.ceil(0.2 * len(rows)))
        judged = []
        for is_new, table in ((False, delivered), (True, fits)):
            for m in table:
                if m["symbol"] not in (None, symbol):
                    continue
                z = m["intercept"] + sum(w * test[f].to_numpy(float) for w, f in zip(m["weights"], m["features"]))
                right = ((1 / (1 + np.exp(-z)) > 0.5).astype(int) == test["label"].to_numpy()).mean()
                judged.append((right, not is_new, datetime.max if is_new else m["saved_at"], m["model_version"]))
        if judged:
            best = max(judged)
            winners[symbol] = (best[3], round(best[0], 9), len(test), len(judged), not best[1])
    return winners


@pytest.mark.parametrize("dataset", ["odd", "sf0.001"])
def test_winners_equal_a_plain_comparison(spark, dataset):
    tables, wh = data_dir(dataset), _wh(spark)
    got = {r["symbol"]: (r["model_version"], round(r["accuracy"], 9), r["n_test"], r["candidates"], r["is_new"])
           for r in promotion.promote_models(spark, tables, warehouse=wh.root).collect()}
    fits = models.time_split_train(spark, tables).collect()
    delivered = spark.read.parquet(f"{tables}/models.parquet").collect()
    assert got and got == _plain_winners(models.training_window(spark, tables).toPandas(), fits, delivered)
    served = {r["symbol"]: r["model_version"] for r in promotion.served_models(spark, wh).collect()}
    assert served == {s: w[0] for s, w in got.items()}
    assert snapshots.read_latest(spark, wh.models, MODELS).count() == len(fits) + len(delivered)


def test_ties_go_to_the_registered_model_saved_last(spark):
    # Made-up models that all predict a rise.
    def model(version, symbol, day, new):
        return (version, symbol, 1.0, [0.0] * 5, FEATURES, None, datetime(2024, 1, day), new)

    candidates = spark.createDataFrame(
        [model("a", None, 1, False), model("b", None, 2, False), model("c", "S", 2, False), model("d", "S", 3, True), model("e", "T", 4, False)],
        "model_version string, symbol string, intercept double, weights array<double>, features array<string>, "
        "accuracy double, saved_at timestamp_ntz, is_new boolean")
    rows = spark.createDataFrame([("S", 1, *[0.0] * 5), ("S", 0, *[0.0] * 5), ("U", 1, *[0.0] * 5)],
                                 ["symbol", "label", *FEATURES])
    best = promotion.best_models(promotion.judge(rows, candidates))
    assert _sorted(best, ["symbol", "model_version", "accuracy", "candidates"]) == [("S", "c", 0.5, 4), ("U", "b", 1.0, 2)]
