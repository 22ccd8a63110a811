"""Parse CSV export lines into typed bronze listing rows.

Export files arrive as lines of text (``file_name``, ``line_no``, ``line``).
Parsing is done with Spark's regex and string expressions, so it runs in the
JVM on every partition with no Python per row:

* one trailing carriage return is dropped; empty lines and header lines (the
  sixteen column names, any case, optionally after a byte-order mark) are
  skipped;
* a line is split at commas outside double quotes; a quoted field loses its
  quotes and doubled quotes become one; an unquoted empty field is NULL and
  a quoted empty field is '';
* a line is quarantined, with a reason, when a quote is left open, it has
  other than sixteen fields, its id is not an integer within bigint range,
  or a numeric field is not a finite decimal number.

Text is kept exactly as received: cleaning happens later, in silver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from domusflow.functions.listing import INTEGER_PATTERN, finite_double
from domusflow.operators.joins import lookup_join, materialize
from domusflow.sources.schemas import FEED_COLUMNS, NUMERIC_FEED_COLUMNS

HEADER_LINE = ",".join(FEED_COLUMNS)
BYTE_ORDER_MARK = "﻿"
# One field per match on the line with a comma put in front: a comma, then any
# run of plain text and quoted sections (a doubled quote is where two sections
# meet).  Every match consumes its comma, so empty fields are kept, and
# matching left to right keeps the work linear in the line length.  The
# possessive runs take text in a few steps rather than one regex step (and
# stack frame) per character, so long fields are safe.
FIELD_TOKEN = ',((?:[^",]++|"[^"]*+")*+)'
# A field that is one quoted text, line breaks included.
QUOTED_FIELD = r'(?s)\A"((?:[^"]++|"")*+)"\z'

REASON_UNCLOSED_QUOTE = "unclosed_quote"
REASON_FIELD_COUNT = "field_count"
REASON_LISTING_ID = "bad_listing_id"
REASON_NUMBER = "bad_number"


def read_export_files(spark: SparkSession, path: str) -> DataFrame:
    """Export files under ``path`` as (file_name, line_no, line) rows, with
    lines numbered from 1 in file order.

    Spark splits large files, and several tasks read one.  A line's number is its
    place within its split plus the lines of the file's earlier splits, of which
    there is one row each.  The lines are stored first, so that both are counted on
    the same rows."""
    lines = materialize(spark.read.text(path, lineSep="\n").select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("start"),
        F.monotonically_increasing_id().alias("id"), F.col("value").alias("line")))
    splits = lines.groupBy("file_name", "start").agg(F.min("id").alias("first"),
                                                     F.count(F.lit(1)).alias("n"))
    earlier = (Window.partitionBy("file_name").orderBy("start")
               .rowsBetween(Window.unboundedPreceding, -1))
    before = splits.select("file_name", "start", (F.coalesce(F.sum("n").over(earlier), F.lit(0))
                                                  - F.col("first")).alias("shift"))
    return lookup_join(lines, before, ["file_name", "start"]).select(
        "file_name", (F.col("id") + F.col("shift") + 1).alias("line_no"), "line")


def _field_value(raw: Column) -> Column:
    quoted = raw.rlike(QUOTED_FIELD)
    return (F.when(quoted, F.replace(F.regexp_extract(raw, QUOTED_FIELD, 1), F.lit('""'),
                                     F.lit('"')))
            .when(raw == "", F.lit(None).cast("string"))
            .otherwise(raw))


def split_feed_lines(lines: DataFrame) -> DataFrame:
    """Every non-skipped line with its sixteen field texts (``f_<name>``)
    and ``reason`` (NULL for a good line)."""
    text = F.regexp_replace(F.col("line"), r"\r\z", "")
    body = F.regexp_replace(text, "^" + BYTE_ORDER_MARK, "")
    staged = lines.select("file_name", "line_no", "line", text.alias("_text"),
                          (F.lower(body) == HEADER_LINE.lower()).alias("_header"))
    staged = staged.where((F.col("_text") != "") & ~F.col("_header"))

    quotes = F.length("_text") - F.length(F.replace(F.col("_text"), F.lit('"'), F.lit("")))
    fields = F.regexp_extract_all(F.concat(F.lit(","), F.col("_text")), F.lit(FIELD_TOKEN),
                                  F.lit(1))
    staged = staged.select("file_name", "line_no", "line", (quotes % 2 == 1).alias("_open"),
                           fields.alias("_fields"))
    # Unquote every field once, as one array expression, then pick fields.
    staged = staged.select("file_name", "line_no", "line", "_open",
                           F.size("_fields").alias("_n"),
                           F.transform("_fields", _field_value).alias("_values"))
    staged = staged.select("file_name", "line_no", "line", "_open", "_n",
                           *[F.try_element_at("_values", F.lit(i + 1)).alias(f"f_{name}")
                             for i, name in enumerate(FEED_COLUMNS)])

    def bad_number(name: str) -> Column:
        v = F.col(f"f_{name}")
        return (v.isNotNull() & (v != "")) & finite_double(v).isNull()

    id_text = F.col("f_listing_id")
    bad_id = (id_text.isNotNull() & (id_text != "")
              & (~id_text.rlike(INTEGER_PATTERN) | id_text.try_cast("long").isNull()))
    any_bad_number = F.lit(False)
    for name in NUMERIC_FEED_COLUMNS:
        any_bad_number = any_bad_number | bad_number(name)
    reason = (F.when(F.col("_open"), F.lit(REASON_UNCLOSED_QUOTE))
              .when(F.col("_n") != len(FEED_COLUMNS), F.lit(REASON_FIELD_COUNT))
              .when(bad_id, F.lit(REASON_LISTING_ID))
              .when(any_bad_number, F.lit(REASON_NUMBER)))
    return staged.withColumn("reason", reason)


def typed_feed_rows(split: DataFrame, load_time: Column) -> DataFrame:
    """Good lines as typed bronze rows: file_name, line_no, the sixteen
    listing fields and load_timestamp."""
    good = split.where(F.col("reason").isNull())
    typed = []
    for name in FEED_COLUMNS:
        v = F.col(f"f_{name}")
        if name == "listing_id":
            v = F.when(v != "", v.try_cast("long"))
        elif name in NUMERIC_FEED_COLUMNS:
            v = finite_double(v)
        typed.append(v.alias(name))
    return good.select("file_name", "line_no", *typed,
                       load_time.cast("timestamp_ntz").alias("load_timestamp"))


def quarantined_lines(split: DataFrame, load_time: Column) -> DataFrame:
    return split.where(F.col("reason").isNotNull()).select(
        "file_name", "line_no", "line", "reason",
        load_time.cast("timestamp_ntz").alias("load_timestamp"))
