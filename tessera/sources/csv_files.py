"""CSV ingest with a declared schema (``COPY t FROM file CSV HEADER NULL 'null'``)."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: A record with its quoted parts, which may hold line breaks.
RECORD = r'(?:[^"\r\n]++|"[^"]*+")++'
#: Stands before quoted text that reads like NULL until the fields are parsed.
MARK = "\x01"


def _records(spark: SparkSession, path: str) -> DataFrame:
    """One row per record, header lines left out.

    Lines are records, and large files are read by several tasks, unless some line ends inside
    quotes. Then each file is cut into records as a whole.
    """
    lines = spark.read.text(path)
    header = lines.where("_metadata.file_block_start = 0").first()
    if not lines.where((F.regexp_count("value", F.lit('"')) % 2) == 1).isEmpty():
        whole = spark.read.text(path, wholetext=True)
        lines = whole.select(F.explode(F.regexp_extract_all("value", F.lit(RECORD), F.lit(0))).alias("value"))
    return lines.where((F.col("value") != "") & (F.col("value") != F.lit(header and header[0])))


def read_csv(spark: SparkSession, path: str, schema: T.StructType, null_text: str = "null") -> DataFrame:
    """Read header CSV files positionally into ``schema``.

    The schema is never inferred. A field that is empty or the unquoted ``null_text`` becomes NULL; in
    quotes, ``null_text`` is text. Double quotes protect commas, quotes and line breaks. A line that
    does not fit the schema fails the read. All files have the same header.
    """
    quoted = f'(^|,)"{re.escape(null_text)}"(?=,|$)'
    marked = F.regexp_replace("value", quoted, f'$1"{MARK}{null_text}"')
    options = {"nullValue": null_text, "quote": '"', "escape": '"', "mode": "FAILFAST",
               "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema)
    rows = _records(spark, path).select(F.from_csv(marked, fields, options).alias("row")).select("row.*")
    return rows.select(*[
        F.when(F.col(f.name) == MARK + null_text, null_text).otherwise(F.col(f.name)).alias(f.name)
        if isinstance(f.dataType, T.StringType) else f.name for f in schema])


def write_csv(df: DataFrame, path: str, null_text: str = "null") -> None:
    """Write header CSV that ``read_csv`` reads back unchanged."""
    (df.write.mode("overwrite").option("header", True).option("nullValue", null_text)
       .option("quote", '"').option("escape", '"')
       .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))
