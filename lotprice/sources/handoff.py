"""The feature hand-off file between the batch preparation and the live pricer.

A CSV folder with a header row and no index column, holding the seven pricing
features plus ``lot_id`` and ``reading_id``. Nulls are written as empty
fields and read back as nulls, surrounding spaces of text are kept; the reader validates the header against the
fixed schema (``enforceSchema=false``), so a file whose header does not match
fails instead of being bound by position.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from lotprice.sources.tables import in_name_order

FEATURE_SCHEMA = StructType([
    StructField("Timestamp", StringType()),
    StructField("Occupancy", LongType()),
    StructField("Capacity", LongType()),
    StructField("QueueLength", LongType()),
    StructField("Traffic", LongType()),
    StructField("IsSpecialDay", LongType()),
    StructField("VehicleWeight", DoubleType()),
    StructField("lot_id", StringType()),
    StructField("reading_id", LongType()),
])


def write_features(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write the hand-off CSV, rows in ``Timestamp`` order across the part
    files (range-partitioned sort, so no single task sorts it all). An
    existing folder is only replaced with ``mode="overwrite"``."""
    (df.select(*FEATURE_SCHEMA.fieldNames()).orderBy("Timestamp", "reading_id")
     .write.mode(mode).option("header", True)
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .csv(path))
    in_name_order(df.sparkSession, path)


def read_features(spark: SparkSession, path: str) -> DataFrame:
    """Read the hand-off CSV under its fixed schema, checking the header."""
    return (spark.read.schema(FEATURE_SCHEMA).option("header", True)
            .option("enforceSchema", False).option("mode", "FAILFAST")
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
            .csv(path))


def read_features_stream(spark: SparkSession, path: str, files_per_trigger: int = 64) -> DataFrame:
    """Stream hand-off CSV files under their fixed schema, checking the header.

    A micro-batch takes at most ``files_per_trigger`` files, in the order in which
    ``write_features`` put them. A reading counts as received when its file was
    written, so those of one file are never late for each other.
    """
    return (spark.readStream.schema(FEATURE_SCHEMA).option("header", True)
            .option("enforceSchema", False).option("mode", "FAILFAST")
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
            .option("maxFilesPerTrigger", files_per_trigger).csv(path)
            .select("*", F.col("_metadata.file_modification_time").alias("received_at")))
