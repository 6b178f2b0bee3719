"""Data-quality rules and key quarantine.

Rules are named boolean Columns.  All rules of a feed are counted in one
aggregation pass (``count_if`` per rule), so checking more rules never adds
a scan.  A rule that evaluates to NULL counts as a failure.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def rule_counts(df: DataFrame, rules: dict[str, Column], label: str) -> DataFrame:
    """Pass and fail counts of each rule: columns feed, rule, passed, failed."""
    passed = [F.count_if(F.coalesce(expr, F.lit(False))).alias(f"p{i}") for i, expr in enumerate(rules.values())]
    totals = df.agg(F.count(F.lit(1)).alias("rows"), *passed)
    pairs = ", ".join(f"'{name}', p{i}" for i, name in enumerate(rules))
    return totals.select(
        F.lit(label).alias("feed"),
        F.col("rows"),
        F.expr(f"stack({len(rules)}, {pairs}) as (rule, passed)"),
    ).select("feed", "rule", "passed", (F.col("rows") - F.col("passed")).alias("failed"))


def apply_rules(df: DataFrame, rules: dict[str, Column]) -> DataFrame:
    """Rows that pass every rule (NULL fails)."""
    cond = F.lit(True)
    for expr in rules.values():
        cond = cond & F.coalesce(expr, F.lit(False))
    return df.where(cond)


def split_by_key(df: DataFrame, typed_key: Column) -> tuple[DataFrame, DataFrame]:
    """(clean, quarantined): rows whose typed key is non-NULL, and the rest."""
    return df.where(typed_key.isNotNull()), df.where(typed_key.isNull())
