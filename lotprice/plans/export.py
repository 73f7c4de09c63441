"""The feature hand-off export and the scheduled end-to-end batch run."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotprice.functions.pricing import DEFAULT_COEFFICIENTS, DemandCoefficients
from lotprice.operators.demand import grouped_daily_price, pooled_daily_price
from lotprice.operators.readings import prepared
from lotprice.operators.running import RUNNING_RULE, running_price
from lotprice.plans.common import publish, raw_readings, run_path
from lotprice.plans.readings import prepare_readings_frame, prepared_reason
from lotprice.sources.handoff import read_features, write_features


def feature_frame(raw: DataFrame) -> DataFrame:
    """The seven features plus ids, for readings with a readable time."""
    r = prepared(raw, require=["ts"],
                 columns=["lot_id", "ts", "Occupancy", "Capacity", "QueueLength", "traffic",
                          "IsSpecialDay", "vehicle_weight"])
    return as_features(r)


def as_features(encoded: DataFrame) -> DataFrame:
    """The hand-off's columns from encoded readings."""
    return encoded.select(F.date_format("ts", "yyyy-MM-dd HH:mm:ss").alias("Timestamp"),
                          "Occupancy", "Capacity", "QueueLength", F.col("traffic").alias("Traffic"),
                          "IsSpecialDay", F.col("vehicle_weight").alias("VehicleWeight"),
                          "lot_id", "reading_id")


def feature_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the hand-off CSV and return the rows as written."""
    path = run_path(spark, "features_csv")
    write_features(feature_frame(raw_readings(spark, data_dir)), path, mode="overwrite")
    return read_features(spark, path)


def feature_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the hand-off CSV, read it back under the fixed schema, and fail
    unless it equals the export row for row."""
    expected = feature_frame(raw_readings(spark, data_dir))
    path = run_path(spark, "features_roundtrip_csv")
    write_features(expected, path, mode="overwrite")
    back = read_features(spark, path)
    if roundtrip_differences(expected, back).limit(1).count():
        raise ValueError("feature hand-off did not survive the CSV round trip")
    return back


def roundtrip_differences(expected: DataFrame, back: DataFrame) -> DataFrame:
    """Rows (by ``reading_id``) that are missing on one side or differ in any
    column, nulls comparing equal only to nulls."""
    cols = [c for c in expected.columns if c != "reading_id"]
    e = expected.select("reading_id", F.struct(*cols).alias("_e"))
    b = back.select("reading_id", F.struct(*cols).alias("_b"))
    return (e.join(b, "reading_id", "full_outer")
            .where(~F.col("_e").eqNullSafe(F.col("_b"))))


def daily_pricing_run(spark: SparkSession, data_dir: str,
                      coef: DemandCoefficients = DEFAULT_COEFFICIENTS) -> DataFrame:
    """Prepare readings, price both models and write the five outputs plus the
    parameters of both models. Every run has its own folders, so reruns add no
    duplicates."""
    readings = publish(prepare_readings_frame(raw_readings(spark, data_dir)), "daily_run/prepared")
    # The other outputs start from the stored readings, which need no more parsing or deduplication.
    checked = readings.withColumns({
        "QueueLength": F.col("queue_length"), "IsSpecialDay": F.col("is_special_day"),
        "weight_dec": F.col("vehicle_weight").cast("decimal(2,1)"), "unpriceable": prepared_reason()})
    valid = checked.where(F.col("unpriceable").isNull())
    reason = F.when(F.col("lot_id").isNull(), "no_lot").otherwise(F.col("unpriceable"))
    outputs = {
        "rejected": checked.select("reading_id", reason.alias("reason")).where(F.col("reason").isNotNull()),
        "model1": running_price(readings.where("lot_id IS NOT NULL AND ts IS NOT NULL")).select("reading_id", "lot_id", "ts", "price"),
        "model2": pooled_daily_price(valid, coef),
        "model2_lot": grouped_daily_price(valid.where(F.col("lot_id").isNotNull()), ["lot_id"], coef),
    }
    counts = [("prepared", readings.count())]
    for name, df in outputs.items():
        stored = publish(df, f"daily_run/{name}")
        counts.append((name, stored.count()))
    params = spark.createDataFrame([(json.dumps({**coef.as_dict(), "running_price": RUNNING_RULE}, sort_keys=True),)], "parameters string")
    publish(params, "daily_run/parameters")
    return spark.createDataFrame(counts, "output string, rows bigint")
