"""Typed ingest of operator-delivered CSV files stored one line per row.

Files arrive with a header line whose column order varies (and sometimes
extra ``Latitude,Longitude`` columns), optional byte-order marks, carriage
returns, quoted fields that may contain commas, and assorted damage. Each line
is split with a quote-aware regular expression (JVM-side, no Python), the
file's own header is joined to its data lines, and fields are bound by name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from lotprice.operators.sequence import checked_broadcast

READING_FIELDS = ["ID", "SystemCodeNumber", "Capacity", "Occupancy", "VehicleType",
                  "TrafficConditionNearby", "QueueLength", "IsSpecialDay", "LastUpdatedDate",
                  "LastUpdatedTime"]
INTEGER_FIELDS = ["ID", "Capacity", "Occupancy", "QueueLength", "IsSpecialDay"]
TEXT_FIELDS = ["SystemCodeNumber", "VehicleType", "TrafficConditionNearby", "LastUpdatedDate",
               "LastUpdatedTime"]

# One field: a double-quoted run (an unclosed quote runs to the end of the
# line) or anything up to the next comma. Every field is preceded by a comma
# (one is put in front of the line), so no match is empty and an empty first
# field is kept.
FIELD_PATTERN = r',("[^"]*(?:"|$)|[^,]*)'
# An integer, optionally written with a zero fraction (12.0).
INTEGER_PATTERN = r"^-?\d+(\.0+)?$"
# Largest number of files whose headers are broadcast to every task.
MAX_BROADCAST_FILES = 1_000_000


def clean_line(line: Column) -> Column:
    """Strip a leading byte-order mark and a trailing carriage return."""
    return F.regexp_replace(F.regexp_replace(line, "^﻿", ""), "\r$", "")


def split_fields(text: Column) -> Column:
    """Split a CSV line into its fields, removing enclosing double quotes."""
    raw = F.regexp_extract_all(F.concat(F.lit(","), text), F.lit(FIELD_PATTERN), 1)
    return F.transform(raw, lambda f: F.when(
        f.startswith('"'), F.regexp_replace(F.regexp_replace(f, '^"', ""), '"$', ""))
        .otherwise(f))


def _integer_ok(v: Column) -> Column:
    return v.isNull() | (v == "") | (v == "NaN") | (
        v.rlike(INTEGER_PATTERN)
        & F.regexp_extract(v, r"^(-?\d+)", 1).try_cast("bigint").isNotNull())


def _integer_value(v: Column) -> Column:
    return F.when(v.rlike(INTEGER_PATTERN), F.regexp_extract(v, r"^(-?\d+)", 1).try_cast("bigint"))


def parsed_lines(lines: DataFrame) -> DataFrame:
    """Every non-empty data line with its fields bound by the file's header.

    Returns ``file_name, line_no, line, reason`` (null when accepted) and one
    typed column per reading field.
    """
    cleaned = lines.withColumn("_text", clean_line(F.col("line")))
    headers = (cleaned.where(F.col("line_no") == 1)
               .select("file_name", split_fields(F.col("_text")).alias("_names")))
    headers = checked_broadcast(headers, MAX_BROADCAST_FILES)
    data = (cleaned.where((F.col("line_no") > 1) & (F.col("_text") != ""))
            .withColumn("_fields", split_fields(F.col("_text")))
            .join(headers, "file_name"))
    same_width = F.size("_fields") == F.size("_names")
    # By place in the header, which may hold unnamed columns more than once.
    values = {name: F.when(same_width, F.get("_fields", F.array_position("_names", name).cast("int") - 1))
              for name in READING_FIELDS}
    ints_ok = F.lit(True)
    for name in INTEGER_FIELDS:
        ints_ok = ints_ok & _integer_ok(values[name])
    id_present = values["ID"].isNotNull() & (values["ID"] != "") & (values["ID"] != "NaN")
    reason = (F.when(~same_width, "field_count")
              .when(~(ints_ok & id_present), "bad_integer"))
    typed = [_integer_value(values[n]).alias(n) if n in INTEGER_FIELDS
             else F.when(values[n] != "", values[n]).alias(n) for n in READING_FIELDS]
    return data.select("file_name", "line_no", "line", reason.alias("reason"), *typed)


def accepted_readings(parsed: DataFrame) -> DataFrame:
    """One typed reading per distinct ID among accepted lines, taken from its
    smallest (file_name, line_no); re-delivered files therefore add nothing."""
    first = F.min_by(F.struct(*READING_FIELDS[1:], "file_name", "line_no"),
                     F.struct("file_name", "line_no"))
    return (parsed.where(F.col("reason").isNull())
            .groupBy("ID").agg(first.alias("r"))
            .select("ID", *[F.col("r." + c).alias(c) for c in READING_FIELDS[1:]],
                    "r.file_name", "r.line_no"))


def file_fingerprints(lines: DataFrame) -> DataFrame:
    """Per file an order-aware content fingerprint computed by partial
    aggregation (no file is ever collected into one task)."""
    h = F.xxhash64(F.col("line_no"), F.col("line")).cast("decimal(20,0)")
    h2 = F.xxhash64(F.col("line"), F.col("line_no"), F.lit(7)).cast("decimal(20,0)")
    return (lines.groupBy("file_name")
            .agg(F.count(F.lit(1)).alias("_lines"), F.sum(h).alias("_h1"), F.sum(h2).alias("_h2")))


def duplicate_files(lines: DataFrame) -> DataFrame:
    """``file_name, duplicate_of``: for each file, the smallest earlier file
    with an identical sequence of lines.

    Files sharing a fingerprint are compared only with the group's first
    file, line by line, so a fingerprint collision can never mark a file as a
    copy, and no all-pairs comparison is made.
    """
    fp = file_fingerprints(lines)
    first = (fp.groupBy("_lines", "_h1", "_h2").agg(F.min("file_name").alias("duplicate_of")))
    pairs = (fp.join(first, ["_lines", "_h1", "_h2"])
             .where(F.col("file_name") > F.col("duplicate_of"))
             .select("file_name", "duplicate_of", "_lines"))
    mine = lines.select("file_name", "line_no", "line")
    theirs = lines.select(F.col("file_name").alias("duplicate_of"), "line_no",
                          F.col("line").alias("_other"))
    matched = (mine.join(pairs.select("file_name", "duplicate_of"), "file_name")
               .join(theirs, ["duplicate_of", "line_no"])
               .where(F.col("line") == F.col("_other"))
               .groupBy("file_name", "duplicate_of").agg(F.count(F.lit(1)).alias("_same")))
    return (pairs.join(matched, ["file_name", "duplicate_of"])
            .where(F.col("_same") == F.col("_lines"))
            .select("file_name", "duplicate_of"))


def read_feed_files(spark: SparkSession, path: str) -> DataFrame:
    """Lines of the delivered CSV files under ``path``: ``file_name, line_no, line``.

    Large files are read in blocks by several tasks. A line's number is its
    place in its block plus the lines of the file's earlier blocks; only one
    row per block is shuffled for that.
    """
    lines = (spark.read.option("lineSep", "\n").option("recursiveFileLookup", True).text(path)
             .select(F.col("_metadata.file_path").alias("file_name"),
                     F.col("_metadata.file_block_start").alias("_block"),
                     F.monotonically_increasing_id().alias("_place"), F.col("value").alias("line")))
    earlier = Window.partitionBy("file_name").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = (lines.groupBy("file_name", "_block")
              .agg(F.min("_place").alias("_first"), F.count(F.lit(1)).alias("_lines"))
              .select("file_name", "_block", "_first", F.coalesce(F.sum("_lines").over(earlier), F.lit(0)).alias("_before")))
    return (lines.join(blocks, ["file_name", "_block"])
            .select("file_name", (F.col("_before") + F.col("_place") - F.col("_first") + 1).alias("line_no"), "line"))
