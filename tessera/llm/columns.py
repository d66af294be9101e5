"""Lets operators that return whole rows work on tables with columns of any name."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def any_column_names(*parameters: str) -> Callable:
    """Decorate an operator whose first argument is a table and whose ``parameters`` name columns of it.

    The operator sees the table's columns under numbered names, so the helper columns that it adds
    clash with none of them. The names come back in the result. Where the table already has a column
    that the operator adds, the operator's own takes its place.
    """
    def decorate(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
        signature = inspect.signature(operator)

        @wraps(operator)
        def run(docs: DataFrame, *args, **kwargs) -> DataFrame:
            given = signature.bind(docs, *args, **kwargs)
            given.apply_defaults()
            inner = {name: f"_input_{i}" for i, name in enumerate(docs.columns)}
            for parameter in parameters:
                value = given.arguments[parameter]
                given.arguments[parameter] = tuple(inner[v] for v in value) if isinstance(value, tuple) else inner[value]
            given.arguments[next(iter(signature.parameters))] = docs.toDF(*inner.values())
            out = operator(*given.args, **given.kwargs)
            added = [c for c in out.columns if c not in inner.values()]
            return out.select(*[F.col(inner[c]).alias(c) for c in docs.columns if c not in added], *added)

        return run

    return decorate
