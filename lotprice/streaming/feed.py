"""The live feature feed: its schema and reader, and complete feeds written for replay."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from lotprice.sources.tables import in_name_order

FEED_SCHEMA = StructType([
    StructField("reading_id", LongType()),
    StructField("lot_id", StringType()),
    StructField("Timestamp", StringType()),
    StructField("Occupancy", LongType()),
    StructField("Capacity", LongType()),
    StructField("QueueLength", LongType()),
    StructField("Traffic", LongType()),
    StructField("IsSpecialDay", LongType()),
    StructField("VehicleWeight", DoubleType()),
    StructField("received_at", TimestampType()),
])

FEATURES = ["Occupancy", "Capacity", "QueueLength", "Traffic", "IsSpecialDay", "VehicleWeight"]


def read_feed_stream(spark: SparkSession, path: str, files_per_trigger: int = 1) -> DataFrame:
    """Stream the feed's files under ``path`` (a folder or glob) with a fixed schema."""
    return (spark.readStream.schema(FEED_SCHEMA)
            .option("maxFilesPerTrigger", files_per_trigger).parquet(path))


def arrange_feed(feed: DataFrame, folder: str, rows_per_file: int = 5_000_000) -> None:
    """Write a complete feed to a new ``folder`` that a stream can take file by file.

    The files hold consecutive spans of ``received_at``. Streams take files by
    their modification times, so these are set in the same order. The last file
    holds a row without an id, which tells live jobs that nothing follows.
    """
    spark = feed.sparkSession
    last, rows = feed.agg(F.max("received_at"), F.count("*")).first()
    columns = FEED_SCHEMA.fieldNames()
    (feed.select(*columns).repartitionByRange(rows // rows_per_file + 1, "received_at")
     .sortWithinPartitions("received_at").write.parquet(folder))
    in_name_order(spark, folder)
    end = F.lit(last) + F.expr("INTERVAL 2 MILLISECONDS")
    (spark.range(1).select(*(F.lit(None).cast(f.dataType).alias(f.name) for f in FEED_SCHEMA if f.name != "received_at"),
                           end.cast("timestamp").alias("received_at")).write.mode("append").parquet(folder))
