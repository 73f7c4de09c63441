"""Cleaning and encoding of raw sensor readings.

Raw readings may be delivered more than once under the same ``reading_id``
(the copies are identical), so every job first keeps one row per id. Filters
and projections are applied *before* the deduplication: it is safe because
copies are identical, and it keeps the deduplicating shuffle small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotprice.functions.labels import (
    is_known_traffic,
    is_known_vehicle,
    traffic_level,
    vehicle_weight,
    vehicle_weight_decimal,
)
from lotprice.functions.pricing import occupancy_ratio
from lotprice.functions.times import day_first_timestamp

RAW_COLUMNS = ["reading_id", "SystemCodeNumber", "Capacity", "Occupancy", "VehicleType",
               "TrafficConditionNearby", "QueueLength", "IsSpecialDay",
               "LastUpdatedDate", "LastUpdatedTime"]

MODEL2_INPUTS = ["ts", "traffic", "vehicle_weight", "Occupancy", "Capacity",
                 "QueueLength", "IsSpecialDay"]


ROWS_PER_TASK = 250_000


def distinct_readings(raw: DataFrame) -> DataFrame:
    """One row per ``reading_id``.

    Rows sharing an id are identical copies, and every column here is derived
    from the row alone, so a plain ``distinct`` on the (already projected)
    row keeps one per id; it hashes the row once instead of carrying a
    ``first`` aggregate per column, which makes the shuffle cheaper. Few ids
    repeat, so a task keeps nearly all rows it deduplicates in memory: they are
    dealt out by id first, over as many tasks as their number needs.
    """
    return raw.repartition(raw.count() // ROWS_PER_TASK + 1, "reading_id").distinct()


def encoded(raw: DataFrame) -> DataFrame:
    """Raw readings plus typed, encoded columns (no row dropped, no dedup).

    Adds ``lot_id`` (code as stored), ``ts`` (day-first event time, null when
    unreadable), ``traffic`` (1-3), ``vehicle_weight``, ``weight_dec`` (exact
    decimal weight for sums) and ``ratio``. The numeric raw columns keep their
    names (Spark resolves names case-insensitively, so lower-case copies such
    as ``capacity`` are only made in final projections).
    """
    return raw.select(
        "*",
        F.col("SystemCodeNumber").alias("lot_id"),
        day_first_timestamp("LastUpdatedDate", "LastUpdatedTime").alias("ts"),
        traffic_level("TrafficConditionNearby").alias("traffic"),
        vehicle_weight("VehicleType").alias("vehicle_weight"),
        vehicle_weight_decimal("VehicleType").alias("weight_dec"),
        occupancy_ratio("Occupancy", "Capacity").alias("ratio"),
    )


def selected(raw: DataFrame, require: list[str] | None = None,
             columns: list[str] | None = None) -> DataFrame:
    """Encoded readings filtered on ``require`` and projected to ``reading_id``,
    ``lot_id``, ``ts`` and ``columns``, *not* deduplicated (for jobs that drop
    repeated ids inside a later shuffle)."""
    df = encoded(raw)
    for name in require or []:
        df = df.where(F.col(name).isNotNull())
    return df.select(*dict.fromkeys(["reading_id", "lot_id", "ts", *(columns or [])]))


def rows_per_day(raw: DataFrame) -> DataFrame:
    """``lot_id, day, n``: at least as many rows as each lot has readable readings of
    the day. Only dates are read, one per lot and spelling, not the time of each row."""
    dates = raw.groupBy(F.col("SystemCodeNumber").alias("lot_id"), "LastUpdatedDate").agg(F.count(F.lit(1)).alias("n"))
    day = F.to_date(day_first_timestamp("LastUpdatedDate", F.lit("0:0:0")))
    # A filter on the day would be pushed down to the rows and parse the date of each.
    readable = F.sum(F.when(day.isNotNull(), F.col("n")))
    return dates.groupBy("lot_id", day.alias("day")).agg(readable.alias("n")).where(F.col("lot_id").isNotNull() & F.col("n").isNotNull())


def prepared(raw: DataFrame, require: list[str] | None = None,
             columns: list[str] | None = None) -> DataFrame:
    """Encoded readings, one per ``reading_id``.

    ``require`` lists encoded columns that must be non-null; ``columns``
    limits the output columns. Cheap checks run before the deduplicating
    shuffle. The check on the parsed time runs after it: a filter on a derived
    column would be pushed below the projection and parse every row twice.
    """
    require = list(require or [])
    df = encoded(raw)
    for name in require:
        if name != "ts":
            df = df.where(F.col(name).isNotNull())
    if columns:
        keep = list(dict.fromkeys(["reading_id", *columns, *(["ts"] if "ts" in require else [])]))
        df = df.select(*keep)
    out = distinct_readings(df)
    if "ts" in require:
        out = out.where(F.col("ts").isNotNull())
        if columns and "ts" not in columns:
            out = out.drop("ts")
    return out


def priceable(raw: DataFrame, columns: list[str] | None = None, with_lot: bool = False) -> DataFrame:
    """Readings that can feed the daily demand price (all Model 2 inputs present)."""
    require = list(MODEL2_INPUTS) + (["lot_id"] if with_lot else [])
    return prepared(raw, require=require, columns=columns)


def unpriceable_flag() -> F.Column:
    """True when a reading cannot feed the daily demand price."""
    return (F.col("ts").isNull()
            | ~is_known_traffic("TrafficConditionNearby")
            | ~is_known_vehicle("VehicleType")
            | F.col("Capacity").isNull() | F.col("Occupancy").isNull()
            | F.col("QueueLength").isNull() | F.col("IsSpecialDay").isNull())


def reject_reason() -> F.Column:
    """First failed check of a reading, in order; null when it passes all."""
    return F.when(F.col("SystemCodeNumber").isNull(), "no_lot").otherwise(unpriceable_reason())


def unpriceable_reason() -> F.Column:
    """First check that keeps a reading out of the daily demand price, or null."""
    return (F.when(F.col("ts").isNull(), "bad_time")
            .when(~is_known_traffic("TrafficConditionNearby"), "bad_traffic")
            .when(~is_known_vehicle("VehicleType"), "bad_vehicle")
            .when(F.col("Capacity").isNull() | F.col("Occupancy").isNull()
                  | F.col("QueueLength").isNull() | F.col("IsSpecialDay").isNull(),
                  "missing_value"))
