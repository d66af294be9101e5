"""JSON object expressions where a repeated key keeps its last value."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tessera.functions.text import col_


def last_wins_entries(entries: Column) -> Column:
    """Drop every ``{key, value}`` entry whose key appears again later in the array."""
    n = F.size(entries)
    return F.filter(
        entries,
        lambda e, i: ~F.exists(F.slice(entries, i + 2, F.greatest(n, F.lit(1))),
                               lambda later: later["key"] == e["key"]))


def object_entries(json_text) -> Column:
    """Top-level entries of a JSON object text as ``array<struct<key, value>>``.

    Values stay JSON text (numbers as written), keys keep case and Unicode,
    and a repeated key keeps its last value. A NULL or non-object text gives NULL.
    """
    return last_wins_entries(F.map_entries(F.from_json(col_(json_text), "map<string,string>")))


def nested_object_entries(json_text) -> Column:
    """``{outer: {inner: value}}`` as ``array<struct<key, value: array<struct<key, value>>>>``."""
    return F.transform(object_entries(json_text),
                       lambda e: F.struct(e["key"].alias("key"),
                                          object_entries(e["value"]).alias("value")))
