"""Personal identifiers in text, by format and by the contexts that formats reveal.

Four kinds are recognised by format: e-mail addresses, IP addresses, card
numbers and international phone numbers. These are seeds. The one or two words
before a seed are a lexical pattern ("call me", "mail:"). Patterns and the
identifiers behind them form a graph that is scored in rounds: a pattern is as
good as the share of its places that hold known identifiers of one kind, and an
identifier as good as its best pattern. Number groups and spelled-out addresses
that no format covers are taken in where a pattern is almost always followed
by one kind.

Everything runs on Spark's own functions. Only short matches and their contexts
are shuffled, never texts.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tessera.sources.sinks import materialize

KINDS = ("email", "ip", "card", "phone")
#: Stands for a single separator between two characters that belong together, so that a pattern can
#: repeat over a plain character class: repeated groups overflow the stack on very long matches.
_JOINT = "\u0001"


@dataclass(frozen=True)
class _Format:
    """A kind of match: what must occur for it, which separators join its parts, and its pattern."""

    kind: str
    needs: str
    joint: str | None
    separator: str
    pattern: str


_FORMATS = (
    _Format("email", "@", r"(?<=[A-Za-z0-9-])\.(?=[A-Za-z0-9-])", ".",
            r"(?:(?<![A-Za-z0-9._%+\x01-])|\G)[A-Za-z0-9._%+\x01-]++@[A-Za-z0-9-]++(?=\x01)[A-Za-z0-9\x01-]++"),
    _Format("ip", "[0-9]\\.[0-9]", None, "", r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"),
    _Format("card", "[0-9][ -]?[0-9]", r"(?<=[0-9])[ -](?=[0-9])", " ", r"[0-9][0-9\x01]++"),
    _Format("phone", "\\+[0-9]", None, "", r"\+[0-9][ ().0-9-]+[0-9]"),
    # Not covered by a format: groups of digits, and addresses with "at" spelled out.
    _Format("number", "[0-9][0-9 ()./-]{5}", None, "", r"(?<![0-9A-Za-z+.-])\(?[0-9][0-9 ()./-]{5,}(?<=[0-9])(?![0-9A-Za-z@])"),
    _Format("address", "[(\\[]at[)\\]]", None, "", r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++ ?[(\[]at[)\]] ?[A-Za-z0-9-]+[A-Za-z0-9. ()\[\]-]*\.?[A-Za-z]{2,}"),
)
#: How much of the text before a match is searched for its pattern. A word cut by this limit is left out.
_REACH = 60
#: Whole numbers of 64 bits in the filter of pattern hashes: 2 MB at any size of the corpus.
_FILTER_SLOTS = 2 ** 18
#: What any match holds.
_SIGNS = r"[0-9@]|[(\[]at"


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _passes_luhn(digits: Column) -> Column:
    """Whether the check digit fits: from the right, every second digit counts double, less 9 above 9."""
    digit = F.transform(F.split(F.reverse(digits), ""), lambda c, i: c.cast("int") * (1 + i % 2))
    return F.aggregate(digit, F.lit(0), lambda total, d: total + d - F.when(d > 9, 9).otherwise(0)) % 10 == 0


def _is_valid(kind: Column, value: Column) -> Column:
    n = F.length(_digits(value))
    return (F.when(kind == "email", True)
            .when(kind == "ip", F.forall(F.split(value, r"\."), lambda part: part.cast("double") <= 255))
            .when(kind == "card", F.when(n.between(16, 19), _passes_luhn(_digits(value))).otherwise(False))
            .when(kind == "phone", n.between(8, 15)).otherwise(False))


def _end_of(gap: Column) -> Column:
    """The last whole words of a text, up to ``_REACH`` characters."""
    return F.when(F.length(gap) > _REACH, F.regexp_replace(F.substring(gap, -_REACH - 1, _REACH + 1), r"^\S+", "")).otherwise(gap)


def _matches(text: Column, form: _Format) -> Column:
    """Array of (kind, place, gap before the match, its length, value, text before it)."""
    plain = F.translate(text, _JOINT, "\u0002")
    joined = F.regexp_replace(plain, form.joint, _JOINT) if form.joint else plain
    gaps, values = F.split(joined, form.pattern, -1), F.regexp_extract_all(joined, F.lit(form.pattern), F.lit(0))
    entries = F.transform(F.arrays_zip(gaps.alias("gap"), values.alias("value")), lambda m, i: F.struct(
        F.lit(form.kind).alias("kind"), i.alias("place"), F.length(m["gap"]).alias("gap"), F.length(m["value"]).alias("size"),
        F.translate(m["value"], _JOINT, form.separator or " ").alias("value"),
        F.lower(F.translate(_end_of(m["gap"]), _JOINT, form.separator or " ")).alias("before")))
    found = F.filter(entries, lambda m: m["value"].isNotNull())
    condition = F.contains(text, F.lit("@")) if form.needs == "@" else text.rlike(form.needs)
    return F.coalesce(F.when(condition, found), F.array())


def format_matches(docs: DataFrame, text: str, row: Column) -> DataFrame:
    """(row, kind, start, end, value, before, known) per match; ``known`` marks valid seeds.

    Positions are in code points, the end exclusive. Rows with equal ``row`` are taken as one.
    """
    every = F.when(F.col(text).rlike(_SIGNS), F.concat(*[_matches(F.col(text), form) for form in _FORMATS]))
    found = docs.select(row.alias("row"), F.explode(every).alias("m"))
    upto = Window.partitionBy("row", "kind").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    return (found.select("row", "m.*").dropDuplicates(["row", "kind", "place"])
            .withColumn("end", F.sum(F.col("gap") + F.col("size")).over(upto))
            .select("row", "kind", (F.col("end") - F.col("size")).alias("start"), "end", "value", "before",
                    _is_valid(F.col("kind"), F.col("value")).alias("known")))


def _patterns(words: Column) -> Column:
    """The last word and the last two words of an array, each as one text."""
    return F.filter(F.array(*[F.when(F.size(words) >= n, F.array_join(F.slice(words, -n, n), " ")) for n in (1, 2)]),
                    lambda p: p.isNotNull())


def _fits(kind: Column, shape: Column, value: Column) -> Column:
    """Whether an uncovered match of ``shape`` could be an identifier of ``kind``."""
    n = F.length(_digits(value))
    return F.when(shape == "address", kind == "email").otherwise(
        ((kind == "phone") & n.between(7, 15)) | ((kind == "card") & n.between(12, 19)))


def _hash_filter(keys: DataFrame) -> DataFrame:
    """One row with an array of ``_FILTER_SLOTS`` numbers, in which every ``key`` has set its bit."""
    bits = keys.groupBy(_slot(F.col("key")).alias("slot")).agg(
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), _bit(F.col("key")))).alias("bits"))
    slots = keys.sparkSession.range(_FILTER_SLOTS).withColumnRenamed("id", "slot").join(bits, "slot", "left")
    ordered = F.sort_array(F.collect_list(F.struct("slot", F.coalesce("bits", F.lit(0)).alias("bits"))))
    return slots.agg(ordered["bits"].alias("bits"))


def _slot(key: Column) -> Column:
    return key.bitwiseAND(F.lit(_FILTER_SLOTS - 1))


def _bit(key: Column) -> Column:
    return F.shiftrightunsigned(key, 58).cast("int")


def _pattern_places(docs: DataFrame, text: str, patterns: DataFrame) -> DataFrame:
    """(pattern, places): how often each pattern's words stand anywhere in the texts."""
    words = docs.select(F.split(F.lower(text), r"\s+").alias("w"))
    pairs = F.zip_with(F.slice("w", 1, F.greatest(F.size("w") - 1, F.lit(0))), F.slice("w", 2, F.greatest(F.size("w") - 1, F.lit(0))),
                       lambda a, b: F.concat(a, F.lit(" "), b))
    keyed = patterns.withColumn("key", F.xxhash64("pattern"))
    # The filter lets few other words through to the shuffle; the join then drops those.
    found = materialize(_hash_filter(keyed), "pattern-filter").scalar()
    key = F.col("key")
    counts = (words.select(F.explode(F.concat("w", pairs)).alias("gram")).select(F.xxhash64("gram").alias("key"))
              .where(F.getbit(F.get(found, _slot(key).cast("int")), _bit(key)) == 1)
              .groupBy("key").agg(F.count("*").alias("places")))
    return keyed.join(counts, "key").select("pattern", "places")


def contextual_matches(docs: DataFrame, text: str, row: Column, matches: DataFrame, min_seeds: int = 3,
                       min_share: float = 0.8) -> DataFrame:
    """(row, kind, start, end) of identifiers that only their context reveals.

    A pattern needs ``min_seeds`` different known identifiers behind it, and ``min_share`` of its
    places in all texts must hold one of the kind. Places with an identifier that is still undecided
    count neither way. What a round finds is known in the next one, so it can reveal new patterns;
    rounds go on until one finds nothing new.
    """
    known, open_ = matches.where("known"), matches.where("kind in ('number', 'address')")
    overlap = (F.col("o.row") == F.col("k.row")) & (F.col("o.start") < F.col("k.end")) & (F.col("k.start") < F.col("o.end"))
    open_ = open_.alias("o").join(known.alias("k"), overlap, "left_anti")
    words = F.filter(F.split("before", r"\s+"), lambda w: w != "")
    edges = materialize(known.unionByName(open_).withColumn("pattern", F.explode(_patterns(words))).drop("before"), "patterns")

    # Patterns before fewer different values can never have enough known ones.
    possible = materialize(edges.groupBy("pattern").agg(F.countDistinct("value").alias("values"))
                           .where(F.col("values") >= min_seeds).select("pattern"), "possible-patterns")
    places = materialize(_pattern_places(docs, text, possible), "pattern-places")
    # One row per pattern and value: rounds need no single places.
    links = materialize(edges.join(places.select("pattern"), "pattern", "left_semi").groupBy("pattern", "value").agg(
        F.count("*").alias("n"), F.count_if(~F.col("known")).alias("n_open")), "pattern-values")

    scores = materialize(edges.where("known").select("value", "kind", F.lit(1.0).alias("score")).distinct(), "known-values")
    found = None
    while True:
        behind = links.join(scores, "value", "left")
        seeds = behind.groupBy("pattern").agg(
            F.countDistinct(F.when(F.col("score").isNotNull(), F.col("value"))).alias("seeds"),
            F.sum(F.when(F.col("score").isNull(), F.col("n_open")).otherwise(0)).alias("undecided"))
        hits = behind.where("score is not null").groupBy("pattern", "kind").agg(F.sum(F.col("score") * F.col("n")).alias("hits"))
        share = F.col("hits") / F.greatest(F.col("places") - F.col("undecided"), "hits")
        good = materialize(hits.join(seeds.where(F.col("seeds") >= min_seeds), "pattern").join(places, "pattern")
                           .where(share >= min_share).select("pattern", F.col("kind").alias("as"), share.alias("share")),
                           "good-patterns")
        revealed = edges.where("not known").join(good, "pattern").where(_fits(F.col("as"), F.col("kind"), F.col("value")))
        # Kept from every round: a pattern's share may fall once more identifiers are decided.
        found = materialize(revealed.select("row", "start", "end", "value", "share", "as") if found is None else
                            found.unionByName(revealed.select(*found.columns)).distinct(), "found")
        new = materialize(revealed.groupBy("value", F.col("as").alias("kind")).agg(F.max("share").alias("score"))
                          .join(scores.select("value").distinct(), "value", "left_anti"), "new-values")
        if new.isEmpty():
            return found.groupBy("row", "start", "end").agg(F.max(F.struct("share", "as"))["as"].alias("kind"))
        scores = materialize(scores.unionByName(new), "known-values")


def personal_data(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """One row per document: identifiers per kind, and the places of all of them.

    ``n_`` columns and ``base_sha256`` cover identifiers recognised by format; ``spans`` adds those
    found by context. Spans are written ``kind:start:end``, by kind and then start. NULL and empty
    texts have none. Repeated rows each keep their row; an empty table gives no rows.
    """
    row = F.xxhash64(key, text)
    matches = materialize(format_matches(docs, text, row), "identifiers")
    known = matches.where("known").select("row", "kind", "start", "end")
    both = known.withColumn("base", F.lit(True)).unionByName(
        contextual_matches(docs, text, row, matches).withColumn("base", F.lit(False)))
    order = F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind"))
    spans = both.groupBy("row").agg(
        *[F.count_if((F.col("kind") == kind) & F.col("base")).alias(f"n_{kind}") for kind in KINDS],
        F.sort_array(F.collect_list(F.struct(order.alias("order"), "start", "end", "kind", "base"))).alias("all"))

    def written(entries: Column) -> Column:
        return F.array_join(F.transform(entries, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    base = F.coalesce(written(F.filter("all", lambda s: s["base"])), F.lit(""))
    return (docs.select(key, row.alias("row")).join(spans, "row", "left")
            .select(key, *[F.coalesce(f"n_{kind}", F.lit(0)).alias(f"n_{kind}") for kind in KINDS],
                    F.sha2(base, 256).alias("base_sha256"), F.coalesce(written(F.col("all")), F.lit("")).alias("spans")))
