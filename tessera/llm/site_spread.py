"""Removal of boilerplate lines that spread over many sites.

Each line's hash gets a HyperLogLog sketch of the sites that hold it. Sketches
merge by aggregation, so a line on every page costs no more than a rare one.
Estimates close to the limit are settled by exact distinct counts; lines on
enough sites are then cut from every document.

Copies of one article also spread over sites. Only lines that recur among
otherwise unlike texts are boilerplate, be they single or in blocks. Where texts are hardly more than
shared lines, one text for each set of such lines keeps them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.columns import any_column_names
from tessera.llm.line_contexts import (SKETCH_LOG_SIZE, among_unlike_texts, lines_to_cut, recurring_lines,
                                       texts_that_keep)
from tessera.sources.sinks import materialize

#: Three standard errors of a HyperLogLog sketch with 2 ** SKETCH_LOG_SIZE registers.
SKETCH_ERROR = 3 * 1.04 / 2 ** (SKETCH_LOG_SIZE / 2)


def _line_hash(line: Column) -> Column:
    return F.xxhash64(F.lower(F.trim(line)))


def site_lines(docs: DataFrame, text: str, site: str) -> DataFrame:
    """(text_key, site, at, line, size) per line that is not blank."""
    placed = docs.select(F.xxhash64(text).alias("text_key"), F.coalesce(F.col(site), F.lit("")).alias("site"),
                         F.posexplode(F.split(F.col(text), "\n")).alias("at", "l"))
    return placed.where(F.trim("l") != "").select(
        "text_key", "site", "at", _line_hash(F.col("l")).alias("line"), F.length(F.trim("l")).alias("size"))


def spread_lines(lines: DataFrame, min_sites: int) -> DataFrame:
    """(line, least) of the lines on at least ``min_sites`` sites; ``least`` is the number of sites."""
    margin = max(1, round(SKETCH_ERROR * min_sites))
    sketched = materialize(
        lines.groupBy("line").agg(F.count("*").alias("places"),
                                  F.hll_sketch_agg("site", F.lit(SKETCH_LOG_SIZE)).alias("sites"))
        .where(F.col("places") >= min_sites)
        .select("line", F.hll_sketch_estimate("sites").alias("least"))
        .where(F.col("least") >= min_sites - margin), "line-sites")
    close = sketched.where(F.col("least") <= min_sites + margin).select("line")
    exact = (lines.join(close, "line", "left_semi").groupBy("line", "site").agg(F.lit(1))
             .groupBy("line").agg(F.count("*").alias("least")).where(F.col("least") >= min_sites))
    return sketched.where(F.col("least") > min_sites + margin).unionAll(exact)


@any_column_names("text", "site")
def without_boilerplate(docs: DataFrame, text: str = "text", site: str = "source", min_sites: int = 5,
                        removed: str = "n_removed_lines") -> DataFrame:
    """``docs`` with boilerplate lines cut from ``text`` and their number in column ``removed``.

    Lines are compared without case and surrounding spaces; blank lines always stay. All
    other text is returned as it was, NULL and empty texts included; a text of boilerplate alone
    becomes empty, unless it is the one that keeps its lines. A NULL site counts as a site named by the empty text. Repeated rows are treated
    alike; an empty table gives no rows.
    """
    lines = materialize(site_lines(docs, text, site), "site-lines")
    spread = materialize(recurring_lines(lines, spread_lines(lines, min_sites), "line"), "spread-lines")
    boilerplate = materialize(among_unlike_texts(spread, "line"), "boilerplate-lines")
    keepers = materialize(texts_that_keep(spread, boilerplate, "line"), "texts-that-keep")
    # Stored, so that the join below may split the partition of a text with very many copies.
    cut = materialize(lines_to_cut(spread.select("text_key", "line"), boilerplate, keepers, "line")
                      .groupBy("text_key").agg(F.collect_set("line").alias("_cut")), "cut-lines")
    parts = F.split(F.col(text), "\n")
    kept = F.filter(parts, lambda x: ~F.array_contains("_cut", _line_hash(x)))
    # The table of cut lines grows with the texts, so it is never sent whole to every executor.
    joined = docs.withColumn("_key", F.xxhash64(text)).join(cut.hint("merge"), F.col("_key") == F.col("text_key"), "left")
    return (joined.withColumn("_kept", F.when(F.col("_cut").isNotNull(), kept))
            .withColumn(removed, F.when(F.col("_kept").isNull(), 0).otherwise(F.size(parts) - F.size("_kept")).cast("long"))
            .withColumn(text, F.when(F.col("_kept").isNull(), F.col(text)).otherwise(F.array_join("_kept", "\n")))
            .select(*docs.columns, removed))
