"""Model 1 jobs: the bounded running price and reports built on it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotprice.operators.readings import rows_per_day, selected
from lotprice.operators.running import running_price as running_price_op
from lotprice.operators.sequence import DEFAULT_TARGET_ROWS
from lotprice.plans.common import publish, raw_readings
from lotprice.plans.daily import daily_price_frame


def running_price_frame(raw: DataFrame, target_rows: int = DEFAULT_TARGET_ROWS,
                        **params) -> DataFrame:
    """Model 1 over raw readings: rows without lot or readable time are left
    out, labels do not matter. Returns ``reading_id, lot_id, ts, price, seq`` and the
    columns to ``keep``."""
    readings = selected(raw, ["lot_id"], ["Occupancy", "Capacity"])
    return running_price_op(readings, target_rows=target_rows, days=rows_per_day(raw), **params).select(
        "reading_id", "lot_id", "ts", "price", "seq", *params.get("keep", ()))


def running_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price every reading of every lot with Model 1; writes the priced table."""
    priced = running_price_frame(raw_readings(spark, data_dir))
    return publish(priced.select("reading_id", "lot_id", "ts", "price"), "running_price")


def ceiling_time(spark: SparkSession, data_dir: str, ceiling: float = 50.0) -> DataFrame:
    """When each lot's running price first reached the ceiling, and the share of
    its readings priced at the ceiling."""
    priced = running_price_frame(raw_readings(spark, data_dir))
    at = F.col("price") == ceiling
    first = F.min(F.when(at, F.struct("seq", "ts")))
    return (priced.groupBy("lot_id")
            .agg(F.count(F.lit(1)).alias("readings"), first.alias("_first"),
                 F.sum(F.when(at, 1).otherwise(0)).alias("_at"))
            .select("lot_id", "readings", F.col("_first.ts").alias("first_ceiling_ts"),
                    F.col("_first.seq").alias("readings_to_ceiling"),
                    (F.col("_at") / F.col("readings")).alias("ceiling_share")))


def running_price_daily_summary(spark: SparkSession, data_dir: str,
                                ceiling: float = 50.0) -> DataFrame:
    """Per lot and day: opening, closing, lowest and highest running price."""
    priced = running_price_frame(raw_readings(spark, data_dir))
    return (priced.groupBy("lot_id", F.to_date("ts").alias("day"))
            .agg(F.min_by("price", "seq").alias("open"), F.max_by("price", "seq").alias("close"),
                 F.min("price").alias("low"), F.max("price").alias("high"),
                 F.count(F.lit(1)).alias("readings"),
                 F.sum(F.when(F.col("price") == ceiling, 1).otherwise(0)).cast("bigint")
                 .alias("at_ceiling")))


def combined_prices_frame(raw: DataFrame) -> DataFrame:
    running = running_price_frame(raw).select(
        F.lit("running").alias("model"), "lot_id", "reading_id", F.col("ts").alias("t"), "price")
    daily = daily_price_frame(raw).select(
        F.lit("daily").alias("model"), F.lit(None).cast("string").alias("lot_id"),
        F.lit(None).cast("bigint").alias("reading_id"), "t", "price")
    return running.unionByName(daily)


def combined_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """One price table holding both models, tagged by a ``model`` column."""
    stored = publish(combined_prices_frame(raw_readings(spark, data_dir)), "combined_prices",
                     partition_by=["model"])
    return stored.select("model", "lot_id", "reading_id", "t", "price")
