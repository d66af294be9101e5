"""What stands around lines that recur: the test that tells boilerplate from copied articles.

A menu or notice recurs among texts that are otherwise unlike, a copied article among its own lines.
So each recurring line is judged by the nearest lines above and below that do not recur themselves,
counted over distinct texts.

Texts with enough lines of their own settle most lines: these are boilerplate wherever they stand. Others
recur only in texts of hardly anything else, which may be pages that are mostly menu or copies of an
article with a footer each. Of such texts, one for each set of these lines keeps them, so neither an
article nor a notice is lost altogether.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

SKETCH_LOG_SIZE = 10
#: The part of a text that must be lines of its own before it can settle that a line is boilerplate everywhere.
MIN_OWN_SHARE = 0.25


def recurring_lines(lines: DataFrame, common: DataFrame, *by: str) -> DataFrame:
    """(text_key, by, least, near, counts) per distinct text and place of a line in ``common``.

    ``lines`` has text_key, at (the place in the text), size and the ``by`` columns, which name a line;
    ``common`` has ``by`` and least. ``near`` stands for the nearest lines outside ``common``.
    """
    marked = lines.join(common.select(*by, "least"), list(by), "left")
    once = marked.groupBy("text_key", "at").agg(*[F.first(c).alias(c) for c in (*by, "size", "least")])
    own = F.col("least").isNull()
    text = Window.partitionBy("text_key")
    above, below = (F.last(F.when(own, F.col("line")), ignorenulls=True).over(
        text.orderBy(at).rowsBetween(Window.unboundedPreceding, 0)) for at in (F.asc("at"), F.desc("at")))
    counts = F.sum(F.when(own, F.col("size")).otherwise(0)).over(text) >= MIN_OWN_SHARE * F.sum("size").over(text)
    return (once.select("text_key", *by, "least", F.xxhash64(above, below).alias("near"), counts.alias("counts"))
            .where("least is not null"))


def among_unlike_texts(recurring: DataFrame, *by: str, min_variety: float = 0.5) -> DataFrame:
    """(by, settled) of lines with different surroundings in ``min_variety`` of their texts, and of ``least``.

    ``settled`` lines also pass among the texts with enough lines of their own alone.
    """
    def distinct(column: str, when: str = "true") -> Column:
        return F.hll_sketch_estimate(F.hll_sketch_agg(F.when(F.expr(when), F.col(column)), F.lit(SKETCH_LOG_SIZE)))

    def varied(near: str, texts: str) -> Column:
        return F.col(near) >= min_variety * F.greatest(texts, "least")

    return (recurring.groupBy(*by)
            .agg(distinct("near").alias("near"), distinct("text_key").alias("texts"),
                 distinct("near", "counts").alias("own_near"), distinct("text_key", "counts").alias("own_texts"),
                 F.max("least").alias("least"))
            .select(*by, varied("own_near", "own_texts").alias("settled"), varied("near", "texts").alias("varied"))
            .where("settled or varied").drop("varied"))


def texts_that_keep(recurring: DataFrame, boilerplate: DataFrame, *by: str) -> DataFrame:
    """(text_key) of the texts that keep their unsettled ``boilerplate`` lines: one for each set of them.

    So do texts where other lines recur too. These are edited copies of one text, of which only the
    lines near an edit have varied surroundings.
    """
    sets = (recurring.join(boilerplate, list(by), "left").groupBy("text_key")
            .agg(F.sort_array(F.collect_set(F.when(~F.col("settled"), F.struct(*by)))).alias("lines"),
                 F.bool_or(F.col("settled").isNull()).alias("edited"))
            .where(F.size("lines") > 0).select("text_key", F.xxhash64("lines").alias("lines"), "edited"))
    first = sets.where("not edited").groupBy("lines").agg(F.min("text_key").alias("text_key"))
    return sets.where("edited").select("text_key").unionAll(first.select("text_key"))


def lines_to_cut(lines: DataFrame, boilerplate: DataFrame, keepers: DataFrame, *by: str) -> DataFrame:
    """The rows of ``lines`` that are ``boilerplate``, without unsettled ones in the texts that keep them."""
    found = lines.join(boilerplate, list(by))
    unsettled = found.where("not settled").join(keepers, "text_key", "left_anti")
    return found.where("settled").unionByName(unsettled).drop("settled")
