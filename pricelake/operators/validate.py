"""All-or-nothing validation of delivered files.

A file (batch) is rejected when any rule fails; the first failing rule, in the order of
``RULES``, is the one reported.  Counting is one aggregation per batch over the parsed lines,
so every rule is evaluated in a single scan with map-side partial aggregation; a very large
file never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Header names every delivered file must carry, matched case-sensitively after trimming.
REQUIRED_COLUMNS = ["date", "open", "high", "low", "close", "volume"]

# Validation rules in the order they are checked.
RULES = [
    "empty",
    "missing_columns",
    "negative_open",
    "negative_close",
    "high_below_low",
    "negative_volume",
]


def value_rules() -> dict[str, Column]:
    """Rules about line values, as predicates over typed lines.  A NULL operand never counts."""
    return {
        "negative_open": F.col("open") < 0,
        "negative_close": F.col("close") < 0,
        "high_below_low": F.col("high") < F.col("low"),
        "negative_volume": F.col("volume") < 0,
    }


def header_names(header: Column | str = "header") -> Column:
    """The header line split on commas, each name trimmed of spaces."""
    h = F.col(header) if isinstance(header, str) else header
    return F.transform(F.split(h, ",", -1), lambda name: F.trim(name))


def missing_header_columns(header: Column | str = "header") -> Column:
    """Required names absent from the header."""
    required = F.array(*[F.lit(c) for c in REQUIRED_COLUMNS])
    return F.array_except(required, header_names(header))


def line_rule_counts(typed_lines: DataFrame, rules_in: dict[str, Column] | None = None) -> DataFrame:
    """Per batch: line count and lines breaking each value rule (repeated lines count each time)."""
    rules = value_rules() if rules_in is None else rules_in
    return typed_lines.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("lines"),
        *[F.count_if(pred).alias(name) for name, pred in rules.items()],
    )


def batch_rule_counts(batches: DataFrame, typed_lines: DataFrame,
                      rules_in: dict[str, Column] | None = None) -> DataFrame:
    """Every batch with its line count and its violation count for each rule.

    ``empty`` is 1 for a batch without lines; ``missing_columns`` counts required names absent
    from the header; value rules count lines.
    """
    rules = value_rules() if rules_in is None else rules_in
    counts = line_rule_counts(typed_lines, rules)
    joined = batches.join(counts, "batch_id", "left")
    lines = F.coalesce(F.col("lines"), F.lit(0)).cast("bigint")
    return joined.select(
        *batches.columns,
        lines.alias("lines"),
        F.when(lines == 0, 1).otherwise(0).cast("bigint").alias("empty"),
        F.size(missing_header_columns("header")).cast("bigint").alias("missing_columns"),
        *[F.coalesce(F.col(r), F.lit(0)).cast("bigint").alias(r) for r in rules],
    )


def with_verdict(rule_counts: DataFrame, rules: list[str] | None = None) -> DataFrame:
    """Add ``rule`` (first failing rule, NULL when the batch passes), ``violations`` (lines
    breaking that rule; 0 for ``empty`` and ``missing_columns``) and ``accepted``."""
    order = RULES if rules is None else rules
    first = F.coalesce(*[F.when(F.col(r) > 0, F.lit(r)) for r in order])
    violations = F.coalesce(
        *[F.when(first == r, F.col(r)) for r in order if r not in ("empty", "missing_columns")],
        F.when(first.isNotNull(), F.lit(0)),
    ).cast("bigint")
    return rule_counts.withColumns({
        "rule": first,
        "violations": violations,
        "accepted": first.isNull(),
    })


def rule_report(rule_counts: DataFrame, rules: list[str] | None = None) -> DataFrame:
    """One row per batch and rule: ``batch_id, rule, violations, passed``."""
    order = RULES if rules is None else rules
    long = rule_counts.unpivot("batch_id", order, "rule", "violations")
    return long.select(
        "batch_id", "rule", F.col("violations").cast("bigint").alias("violations"),
        (F.col("violations") == 0).alias("passed"),
    )


class BatchRejected(ValueError):
    """Raised by :func:`require_valid` when a gated batch fails a rule."""


def require_valid(verdicts: DataFrame) -> None:
    """Raise on the first rejected batch, naming its rule: the gate of a strict single-file load."""
    bad = verdicts.where(~F.col("accepted")).select("batch_id", "rule", "violations").limit(1).collect()
    if bad:
        row = bad[0]
        raise BatchRejected(f"batch {row.batch_id} failed rule {row.rule} ({row.violations} lines)")
