"""Jobs that apply each operator to its whole table of a source folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.llm.fingerprints import near_duplicates
from tessera.llm.language_model import text_scores
from tessera.llm.line_frequency import quality_verdicts
from tessera.llm.page_text import page_texts
from tessera.llm.personal_data import personal_data
from tessera.llm.phrase_index import benchmark_overlap
from tessera.llm.site_spread import without_boilerplate
from tessera.llm.source_mix import mixed_sources
from tessera.llm.subwords import subword_digests
from tessera.llm.text_quality import quality_scores
from tessera.llm.token_attribution import section_tokens


def _table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def boilerplate_removal(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents without the lines that many sites share."""
    return without_boilerplate(_table(spark, source_dir, "documents"))


def quality_rules(spark: SparkSession, source_dir: str) -> DataFrame:
    """Measures of every document and whether the quality rules keep it."""
    return quality_verdicts(_table(spark, source_dir, "documents")).drop("_row")


def contamination(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much of every document repeats benchmark passages."""
    return benchmark_overlap(_table(spark, source_dir, "documents"), _table(spark, source_dir, "benchmark"))


def source_mixture(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents with their slot in an interleaving by target weight per source."""
    return mixed_sources(_table(spark, source_dir, "documents"))


def near_duplicate_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return near_duplicates(_table(spark, source_dir, "documents"))


def text_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality score of every document, learned from the labelled ones."""
    return quality_scores(_table(spark, source_dir, "documents"), _table(spark, source_dir, "labels"))


def identifiers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Personal identifiers in every document."""
    return personal_data(_table(spark, source_dir, "documents"))


def line_tokens(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tokens of every line of every document."""
    return section_tokens(_table(spark, source_dir, "documents"))


def articles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Main text of every page."""
    return page_texts(_table(spark, source_dir, "pages"))


def language_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Log probability of every document under a language model of the documents not held out."""
    return text_scores(_table(spark, source_dir, "documents"))


def subword_tokens(spark: SparkSession, source_dir: str) -> DataFrame:
    """Subword count of every document, with digests of its ids and of the text that they decode to."""
    return subword_digests(_table(spark, source_dir, "documents"))
