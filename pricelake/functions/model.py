"""Logistic scoring as column arithmetic over a model's weight and feature-name arrays."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from pricelake.schemas import FEATURES


def linear_score(weights: Column | str = "weights", features: Column | str = "features",
                 intercept: Column | str = "intercept", names: Sequence[str] = tuple(FEATURES)) -> Column:
    """``intercept + sum(weights[i] * row[features[i]])``; NULL when a used feature is NULL.

    Feature values are looked up by name, so a model may list its features in any order.
    """
    values = F.create_map(*[x for n in names for x in (F.lit(n), F.col(n).cast("double"))])
    w = F.col(weights) if isinstance(weights, str) else weights
    f = F.col(features) if isinstance(features, str) else features
    b = F.col(intercept) if isinstance(intercept, str) else intercept
    terms = F.zip_with(w, f, lambda wi, fi: wi * F.element_at(values, fi))
    return F.aggregate(terms, b.cast("double"), lambda acc, t: acc + t)


def sigmoid(z: Column) -> Column:
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-z))


def rise_probability(**kw) -> Column:
    """Probability of a rise under the model columns of the row."""
    return sigmoid(linear_score(**kw))
