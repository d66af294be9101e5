"""Constraint checks: each returns the violating rows, nothing is removed.

* ``duplicate_keys``   -- PRIMARY KEY / UNIQUE: keys held by more than one row.
* ``missing_references`` -- FOREIGN KEY ... MATCH SIMPLE: non-NULL child keys
  with no parent, for one or several parent tables at once.
* ``null_violations``  -- NOT NULL: one row per (row, column) that is NULL.
* ``enum_violations``  -- a value outside a fixed list of labels.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def duplicate_keys(df: DataFrame, keys: list[str], count_col: str = "n",
                   ignore_null_keys: bool = True) -> DataFrame:
    """Keys occurring in more than one row, with their row count."""
    rows = df
    if ignore_null_keys:
        rows = rows.where(reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys]))
    return (rows.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_col))
                .where(F.col(count_col) > 1))


def conflicting_keys(df: DataFrame, keys: list[str], count_col: str = "n") -> DataFrame:
    """Keys held by two or more rows that are not all equal.

    Exact repeats alone are not a conflict: a key conflicts when its rows
    hold more than one distinct row value. ``count_col`` counts all rows.
    """
    others = [c for c in df.columns if c not in keys]
    return (df.where(reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys]))
              .groupBy(*keys)
              .agg(F.count(F.lit(1)).alias(count_col),
                   F.count_distinct(F.struct(*[F.col(c) for c in others])).alias("_distinct"))
              .where(F.col("_distinct") > 1)
              .drop("_distinct"))


def missing_references(child: DataFrame, references: dict[str, tuple[str, DataFrame, str]],
                       label_col: str = "missing") -> DataFrame:
    """Child rows whose non-NULL reference finds no parent key.

    ``references`` maps a label to ``(child column, parent table, parent
    key)``. Each parent is reduced to its distinct keys and joined once, so
    the check costs one join per reference. The label column says which
    references failed: the single label, or ``'both'`` when two fail.
    """
    flagged = child
    flags = []
    for i, (label, (child_col, parent, parent_key)) in enumerate(references.items()):
        keys = parent.select(F.col(parent_key).alias(f"_k{i}")).distinct().withColumn(f"_hit{i}", F.lit(True))
        flagged = flagged.join(keys, F.col(child_col) == F.col(f"_k{i}"), "left").drop(f"_k{i}")
        miss = F.col(child_col).isNotNull() & F.col(f"_hit{i}").isNull()
        flags.append((label, miss, f"_hit{i}"))
    any_miss = reduce(lambda a, b: a | b, [m for _, m, _ in flags])
    if len(flags) == 1:
        label = F.lit(flags[0][0])
    else:
        all_miss = reduce(lambda a, b: a & b, [m for _, m, _ in flags])
        label = F.when(all_miss, F.lit("both"))
        for name, miss, _ in flags:
            label = label.when(miss, F.lit(name))
    return (flagged.where(any_miss).withColumn(label_col, label)
                   .drop(*[h for _, _, h in flags]))


def null_violations(df: DataFrame, rules: dict[str, Column], keep: list[str],
                    rule_col: str = "rule") -> DataFrame:
    """One row per input row and rule whose condition holds; ``rules`` maps name to a condition."""
    checks = F.array(*[F.when(cond, F.lit(name)) for name, cond in rules.items()])
    return (df.select(*keep, F.explode(checks).alias(rule_col))
              .where(F.col(rule_col).isNotNull()))


def enum_violations(df: DataFrame, column: str, labels: list[str]) -> DataFrame:
    """Rows whose ``column`` is NULL or not exactly one of ``labels``."""
    return df.where(F.col(column).isNull() | ~F.col(column).isin(labels))


def check_foreign_key(child: DataFrame, child_col: str, parent: DataFrame, parent_key: str) -> DataFrame:
    """Child rows with a non-NULL ``child_col`` that matches no ``parent_key``."""
    return (child.where(F.col(child_col).isNotNull())
                 .join(parent.select(F.col(parent_key).alias(child_col)).distinct(), child_col, "left_anti"))
