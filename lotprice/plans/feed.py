"""Jobs over the raw delivered CSV files (``feed_lines``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotprice.plans.common import feed_lines, publish
from lotprice.sources.feed_files import (
    accepted_readings,
    clean_line,
    duplicate_files,
    parsed_lines,
)


def raw_feed_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse delivered files into typed readings (written), quarantining
    rejected lines with their reason beside them."""
    parsed = parsed_lines(feed_lines(spark, data_dir))
    publish(parsed.where(F.col("reason").isNotNull())
            .select("file_name", "line_no", "reason", "line"), "feed_ingest/quarantine")
    return publish(accepted_readings(parsed), "feed_ingest/readings")


def feed_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every non-empty data line the typed ingest rejects, with the reason."""
    parsed = parsed_lines(feed_lines(spark, data_dir))
    return (parsed.where(F.col("reason").isNotNull())
            .select("file_name", "line_no", "reason", "line"))


def feed_file_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """One line per delivered file: header, accepted and rejected lines, and
    which earlier delivery it repeats."""
    lines = feed_lines(spark, data_dir)
    header = (lines.where(F.col("line_no") == 1)
              .select("file_name", clean_line(F.col("line")).alias("header"),
                      F.col("line").endswith("\r").alias("crlf")))
    counts = (parsed_lines(lines).groupBy("file_name")
              .agg(F.count(F.lit(1)).alias("data_lines"),
                   F.count(F.when(F.col("reason").isNull(), 1)).alias("accepted"),
                   F.count(F.when(F.col("reason").isNotNull(), 1)).alias("rejected")))
    zero = F.lit(0).cast("bigint")
    return (header.join(counts, "file_name", "left")
            .join(duplicate_files(lines), "file_name", "left")
            .select("file_name", "header",
                    F.coalesce("data_lines", zero).alias("data_lines"),
                    F.coalesce("accepted", zero).alias("accepted"),
                    F.coalesce("rejected", zero).alias("rejected"),
                    "crlf", "duplicate_of"))
