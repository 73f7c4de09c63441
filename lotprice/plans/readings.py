"""Cleaning, encoding and validation jobs over the raw readings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from lotprice.functions.labels import TRAFFIC_LEVELS, VEHICLE_WEIGHTS
from lotprice.operators.ordering import global_position
from lotprice.operators.readings import (
    RAW_COLUMNS,
    distinct_readings,
    encoded,
    prepared,
    reject_reason,
)
from lotprice.plans.common import publish, raw_readings

PREPARED_COLUMNS = ["reading_id", "lot_id", "ts", "capacity", "occupancy", "queue_length",
                    "traffic", "vehicle_weight", "is_special_day"]


def _prepared_projection(df: DataFrame, *others: str) -> DataFrame:
    return df.select("reading_id", "lot_id", "ts", F.col("Capacity").alias("capacity"),
                     F.col("Occupancy").alias("occupancy"),
                     F.col("QueueLength").alias("queue_length"), "traffic", "vehicle_weight",
                     F.col("IsSpecialDay").alias("is_special_day"), *others)


def prepare_readings_frame(raw: DataFrame) -> DataFrame:
    """Typed, encoded readings; one row per reading_id; nothing dropped."""
    return _prepared_projection(prepared(raw))


def prepared_reason() -> Column:
    """``operators.readings.unpriceable_reason`` of readings that are already prepared."""
    missing = [F.col(c).isNull() for c in ("capacity", "occupancy", "queue_length", "is_special_day")]
    return (F.when(F.col("ts").isNull(), "bad_time")
            .when(F.col("traffic").isNull(), "bad_traffic")
            .when(F.col("vehicle_weight").isNull(), "bad_vehicle")
            .when(missing[0] | missing[1] | missing[2] | missing[3], "missing_value"))


def prepare_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and encode the raw readings and write the prepared table."""
    return publish(prepare_readings_frame(raw_readings(spark, data_dir)), "prepared_readings")


def rejected_readings_frame(raw: DataFrame) -> DataFrame:
    return (distinct_readings(encoded(raw).select("reading_id", reject_reason().alias("reason")))
            .where(F.col("reason").isNotNull()))


def rejected_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split readings that cannot feed the daily price into a reject table,
    writing the valid readings beside it."""
    raw = raw_readings(spark, data_dir)
    # Only columns that are written go through the deduplicating shuffle.
    checked = distinct_readings(_prepared_projection(encoded(raw).withColumn("reason", reject_reason()), "reason"))
    publish(checked.where(F.col("reason").isNull()).drop("reason"), "validated/valid")
    return publish(checked.where(F.col("reason").isNotNull()).select("reading_id", "reason"),
                   "validated/rejected")


def encode_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Traffic level and vehicle weight codes beside the raw labels."""
    raw = raw_readings(spark, data_dir)
    return prepared(raw, columns=["TrafficConditionNearby", "traffic", "VehicleType",
                                  "vehicle_weight"]).select(
        "reading_id", "TrafficConditionNearby", "traffic", "VehicleType", "vehicle_weight")


def parse_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Day-first event time of each reading, with an ``ok`` flag."""
    raw = raw_readings(spark, data_dir)
    return (prepared(raw, columns=["LastUpdatedDate", "LastUpdatedTime", "ts"])
            .select("reading_id", "LastUpdatedDate", "LastUpdatedTime", "ts",
                    F.col("ts").isNotNull().alias("ok")))


def occupancy_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occupancy over capacity (zero capacity counts as one), unclipped."""
    raw = raw_readings(spark, data_dir)
    return prepared(raw, columns=["Occupancy", "Capacity", "ratio"]).select(
        "reading_id", "Occupancy", "Capacity", "ratio")


def lot_seed_prices(spark: SparkSession, data_dir: str, start: float = 10.0) -> DataFrame:
    """Every distinct lot code in the readings with the starting running price."""
    raw = raw_readings(spark, data_dir)
    return (raw.where(F.col("SystemCodeNumber").isNotNull())
            .select(F.col("SystemCodeNumber").alias("lot_id")).distinct()
            .withColumn("price", F.lit(float(start))))


def label_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct spelling of the two label columns, with counts and
    whether the encoders accept it."""
    raw = raw_readings(spark, data_dir)
    labels = distinct_readings(raw.select("reading_id", "TrafficConditionNearby", "VehicleType"))
    long = labels.select(F.explode(F.array(
        F.struct(F.lit("TrafficConditionNearby").alias("column_name"),
                 F.col("TrafficConditionNearby").alias("value")),
        F.struct(F.lit("VehicleType").alias("column_name"),
                 F.col("VehicleType").alias("value")))).alias("kv")).select("kv.*")
    counted = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("readings"))
    accepted = F.coalesce(
        F.when(F.col("column_name") == "TrafficConditionNearby",
               F.col("value").isin(*TRAFFIC_LEVELS))
        .otherwise(F.col("value").isin(*VEHICLE_WEIGHTS)), F.lit(False))
    normalized = F.lower(F.regexp_replace("value", r"^\s+|\s+$", ""))
    return counted.select("column_name", "value", "readings", accepted.alias("accepted"),
                          normalized.alias("normalized"))


CONTENT_COLUMNS = RAW_COLUMNS[1:]


def canonical_readings_frame(raw: DataFrame) -> DataFrame:
    """Exact repeats and re-sent copies collapsed onto the smallest id.

    Copies under one id are identical, so a single aggregate on the nine
    content columns (nulls group together) does both deduplications at once.
    """
    return (raw.groupBy(*CONTENT_COLUMNS).agg(F.min("reading_id").alias("reading_id"))
            .select(*RAW_COLUMNS))


def canonical_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the deduplicated reading set."""
    return publish(canonical_readings_frame(raw_readings(spark, data_dir)), "canonical_readings")


def resent_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of readings re-sent under new ids, naming the id to keep."""
    raw = raw_readings(spark, data_dir)
    return (distinct_readings(raw).groupBy(*CONTENT_COLUMNS)
            .agg(F.min("reading_id").alias("kept_id"), F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") >= 2)
            .select("kept_id", F.col("SystemCodeNumber").alias("lot_id"), "LastUpdatedDate",
                    "LastUpdatedTime", "copies"))


def ordered_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """All readings in event-time order (null times last), numbered from 0."""
    raw = raw_readings(spark, data_dir)
    df = prepared(raw, columns=["lot_id", "ts"])
    ordered = global_position(df, [F.col("ts").asc_nulls_last(), F.col("reading_id").asc()],
                              start=0)
    return ordered.select("position", "reading_id", "lot_id", "ts")


def first_readings(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The first ``n`` readings by event time, as a preview of the sorted table."""
    raw = raw_readings(spark, data_dir)
    df = prepared(raw, require=["ts"], columns=["lot_id", "ts", "Occupancy", "Capacity"])
    top = df.orderBy("ts", "reading_id").limit(n)
    # ``top`` holds at most n rows, so this window runs over n rows.
    w = F.row_number().over(Window.orderBy("ts", "reading_id")) - 1
    return top.select(w.cast("bigint").alias("position"), "reading_id", "lot_id", "ts",
                      "Occupancy", "Capacity")
