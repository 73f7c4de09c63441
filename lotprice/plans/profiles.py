"""Occupancy profiles and demand drivers: per lot, zone, hour and day."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from lotprice.functions.labels import TRAFFIC_LEVELS, VEHICLE_WEIGHTS
from lotprice.functions.pricing import DEFAULT_COEFFICIENTS, linear_price
from lotprice.functions.times import day_end
from lotprice.operators.demand import (
    combine_aggregates,
    demand_from_aggregates,
    finish_aggregates,
    partial_aggregates,
)
from lotprice.operators.readings import prepared, selected
from lotprice.operators.sequence import checked_broadcast
from lotprice.plans.common import lots, raw_readings
from lotprice.plans.daily import lot_daily_price_frame, priceable_readings
from lotprice.session import ship_package

MEASURED = ["lot_id", "ts", "Occupancy", "Capacity"]
# Largest (lot, hour) statistics table broadcast for the anomaly join.
MAX_BROADCAST_GROUPS = 5_000_000


def measured(spark: SparkSession, data_dir: str, columns: list[str],
             require: list[str] = MEASURED) -> DataFrame:
    """Readings once per id with lot, time, occupancy and capacity present."""
    return prepared(raw_readings(spark, data_dir), require=require,
                    columns=["ratio", *require, *columns])


def lot_hourly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per lot and hour of day: readings, mean and largest occupancy ratio."""
    r = measured(spark, data_dir, [])
    return (r.groupBy("lot_id", F.hour("ts").alias("hour"))
            .agg(F.count(F.lit(1)).alias("readings"), F.avg("ratio").alias("mean_ratio"),
                 F.max("ratio").alias("max_ratio")))


def lot_daily_utilization(spark: SparkSession, data_dir: str, full: float = 0.9) -> DataFrame:
    """Per lot and day: mean and peak ratio, share of readings at 90% or more."""
    r = measured(spark, data_dir, ["QueueLength"])
    return (r.groupBy("lot_id", F.to_date("ts").alias("day"))
            .agg(F.count(F.lit(1)).alias("readings"), F.avg("ratio").alias("mean_ratio"),
                 F.max("ratio").alias("peak_ratio"),
                 (F.count(F.when(F.col("ratio") >= full, 1)) / F.count(F.lit(1))).alias("full_share"),
                 F.max("QueueLength").alias("queue_max")))


def queue_pressure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per lot and day: how often vehicles queued and how long queues grew."""
    r = measured(spark, data_dir, [], require=["lot_id", "ts", "QueueLength"])
    return (r.groupBy("lot_id", F.to_date("ts").alias("day"))
            .agg(F.count(F.lit(1)).alias("readings"),
                 F.count(F.when(F.col("QueueLength") > 0, 1)).alias("queued"),
                 F.max("QueueLength").alias("max_queue"), F.avg("QueueLength").alias("mean_queue"))
            .select("lot_id", "day", "readings", "queued",
                    (F.col("queued") / F.col("readings")).alias("queued_share"),
                    "max_queue", "mean_queue"))


def weekday_hour_profile(spark: SparkSession, data_dir: str, full: float = 0.9) -> DataFrame:
    """City-wide occupancy by weekday (1 Monday .. 7 Sunday) and hour."""
    r = measured(spark, data_dir, [], require=["ts", "Occupancy", "Capacity"])
    return (r.groupBy((F.weekday("ts") + 1).alias("weekday"), F.hour("ts").alias("hour"))
            .agg(F.count(F.lit(1)).alias("readings"), F.avg("ratio").alias("mean_ratio"),
                 (F.count(F.when(F.col("ratio") >= full, 1)) / F.count(F.lit(1))).alias("p_full")))


def traffic_vehicle_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean occupancy ratio and queue per (traffic level, vehicle type)."""
    r = prepared(raw_readings(spark, data_dir), require=["Occupancy", "Capacity"],
                 columns=["ratio", "TrafficConditionNearby", "VehicleType", "QueueLength"])
    r = r.where(F.col("TrafficConditionNearby").isin(*TRAFFIC_LEVELS)
                & F.col("VehicleType").isin(*VEHICLE_WEIGHTS))
    return (r.groupBy(F.col("TrafficConditionNearby").alias("traffic"),
                      F.col("VehicleType").alias("vehicle"))
            .agg(F.count(F.lit(1)).alias("readings"), F.avg("ratio").alias("mean_ratio"),
                 F.avg("QueueLength").alias("mean_queue")))


def vehicle_mix_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per lot and day: count of each vehicle type and the mean vehicle weight."""
    r = prepared(raw_readings(spark, data_dir), require=["lot_id", "ts"],
                 columns=["lot_id", "ts", "VehicleType", "weight_dec"])
    v = F.col("VehicleType")
    known = F.coalesce(v.isin(*VEHICLE_WEIGHTS), F.lit(False))
    return (r.groupBy("lot_id", F.to_date("ts").alias("day"))
            .agg(F.count(F.when(v == "car", 1)).alias("cars"),
                 F.count(F.when(v == "bike", 1)).alias("bikes"),
                 F.count(F.when(v == "cycle", 1)).alias("cycles"),
                 F.count(F.when(v == "truck", 1)).alias("trucks"),
                 F.count(F.when(~known, 1)).alias("other"),
                 (F.sum("weight_dec").cast("double") / F.count("weight_dec")).alias("mean_weight")))


def special_day_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per lot, how much fuller it runs on special days than on ordinary days."""
    r = prepared(raw_readings(spark, data_dir),
                 require=["lot_id", "Occupancy", "Capacity", "IsSpecialDay"],
                 columns=["lot_id", "ratio", "IsSpecialDay"])
    sp, no = F.col("IsSpecialDay") == 1, F.col("IsSpecialDay") == 0
    agg = (r.groupBy("lot_id")
           .agg(F.count(F.when(sp, 1)).alias("special_readings"),
                F.count(F.when(no, 1)).alias("normal_readings"),
                F.avg(F.when(sp, F.col("ratio"))).alias("special_mean"),
                F.avg(F.when(no, F.col("ratio"))).alias("normal_mean")))
    return (agg.where((F.col("special_readings") > 0) & (F.col("normal_readings") > 0))
            .withColumn("uplift", F.col("special_mean") - F.col("normal_mean")))


def busiest_lots_topk(spark: SparkSession, data_dir: str, k: int = 10,
                      buckets: int = 64) -> DataFrame:
    """For each day, the ``k`` lots with the highest mean occupancy ratio.

    Two-level top-k: a first window keeps the best ``k`` per (day, lot-hash
    bucket), so the final per-day ranking sees at most ``k * buckets`` rows
    per day however many lots report.
    """
    r = measured(spark, data_dir, [])
    per_lot = (r.groupBy(F.to_date("ts").alias("day"), "lot_id")
               .agg(F.avg("ratio").alias("mean_ratio"), F.count(F.lit(1)).alias("readings")))
    # Means of equal ratio sums can differ in the last bits depending on how
    # the sum was split across partitions; ranking on 12 decimals makes equal
    # means tie (and fall back to the lot code) on any cluster layout.
    order = [F.round("mean_ratio", 12).desc(), F.col("lot_id").asc()]
    bucket = F.pmod(F.xxhash64("lot_id"), F.lit(buckets))
    local = (per_lot.withColumn("_b", bucket)
             .withColumn("_r", F.row_number().over(Window.partitionBy("day", "_b").orderBy(*order)))
             .where(F.col("_r") <= k))
    ranked = local.withColumn("rank", F.row_number().over(Window.partitionBy("day").orderBy(*order)))
    return ranked.where(F.col("rank") <= k).select("day", F.col("rank").cast("int"), "lot_id",
                                                   "mean_ratio", "readings")


def rolling_occupancy_3h(spark: SparkSession, data_dir: str, window_seconds: int = 3 * 3600) -> DataFrame:
    """For every reading, the lot's mean ratio over the 3 hours up to it.

    The total of each second enters a running sum and leaves it
    ``window_seconds`` (at most a day) later, so the work grows in line with the
    readings. Every day has a sum of its own, which what still counts at midnight
    enters anew; a task therefore holds one lot's seconds of one day at most.
    Decimal sums leave nothing behind when a total is taken out again.
    """
    r = measured(spark, data_dir, [])
    seconds = r.groupBy("lot_id", "ts").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col("ratio").cast("decimal(28,18)")).alias("total"))
    leaves = F.col("ts") + F.make_dt_interval(secs=F.lit(window_seconds).cast("decimal(18,6)"))
    midnight = day_end("ts")

    def change(at: Column, sign: int, own: bool = False) -> Column:
        return F.struct(at.alias("at"), (sign * F.col("n")).alias("n"),
                        (sign * F.col("total")).cast("decimal(38,18)").alias("total"), F.lit(own).alias("own"))

    changes = F.when(leaves < midnight, F.array(change(F.col("ts"), 1, True), change(leaves, -1))).otherwise(
        F.array(change(F.col("ts"), 1, True), change(midnight, 1), change(leaves, -1)))
    # The default frame includes all changes of the same second.
    so_far = Window.partitionBy("lot_id", F.to_date("at")).orderBy("at")
    means = (seconds.select("lot_id", F.inline(changes))
             .select("lot_id", F.col("at").alias("ts"), "own", F.sum("n").over(so_far).alias("window_readings"),
                     F.sum("total").over(so_far).cast("double").alias("total"))
             .where("own"))
    return r.join(means, ["lot_id", "ts"]).select(
        "reading_id", "lot_id", "ts", "window_readings",
        (F.col("total") / F.col("window_readings")).alias("mean_ratio_3h"))


def half_hour_grid(spark: SparkSession, data_dir: str, first_slot: str = "08:00",
                   slots: int = 28, slot_minutes: int = 30) -> DataFrame:
    """Each lot's occupancy on a half-hour grid, carrying the last reading forward.

    An as-of join without a per-lot sort: each reading is assigned to the
    first slot at or after it, the latest reading per (lot, day, slot) is kept
    by a partial aggregate, and the small grid (``slots`` rows per lot-day) is
    forward-filled. Repeated readings cannot change the latest one. Readings
    after the last slot only show that the lot reported on that day.
    """
    r = selected(raw_readings(spark, data_dir), ["lot_id", "Occupancy"], ["Occupancy"])
    h, m = (int(x) for x in first_slot.split(":"))
    start = h * 3600 + m * 60
    step = slot_minutes * 60
    sod = F.hour("ts") * 3600 + F.minute("ts") * 60 + F.second("ts")
    j = F.greatest(F.lit(0), F.ceil((sod - F.lit(start)) / F.lit(step))).cast("int")
    latest = (r.groupBy("lot_id", F.to_date("ts").alias("day"), F.least(j, F.lit(slots)).alias("j"))
              .agg(F.max_by(F.struct("Occupancy", "ts"), F.struct("ts", "reading_id")).alias("s"))
              .where(F.col("day").isNotNull()))
    grid = (latest.select("lot_id", "day").distinct()
            .withColumn("j", F.explode(F.sequence(F.lit(0), F.lit(slots - 1)))))
    w = (Window.partitionBy("lot_id", "day").orderBy("j")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    filled = (grid.join(latest, ["lot_id", "day", "j"], "left")
              .withColumn("s", F.last("s", ignorenulls=True).over(w)))
    slot = (F.col("day").cast("timestamp_ntz")
            + F.make_dt_interval(secs=(F.lit(start) + F.col("j") * step).cast("decimal(18,6)")))
    return filled.select(
        "lot_id", slot.alias("slot"), F.col("s.Occupancy").alias("occupancy"),
        (F.lit(start) + F.col("j") * step
         - (F.hour("s.ts") * 3600 + F.minute("s.ts") * 60 + F.second("s.ts"))).cast("bigint")
        .alias("age_seconds"))


def zone_daily_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per city zone and day: vehicles per bay summed over the zone's lots.

    Readings are reduced to one row per (lot, day) before the register join."""
    r = prepared(raw_readings(spark, data_dir), require=["ts", "Occupancy", "Capacity"],
                 columns=["SystemCodeNumber", "ts", "Occupancy", "Capacity"])
    per_lot = (r.groupBy("SystemCodeNumber", F.to_date("ts").alias("day"))
               .agg(F.count(F.lit(1)).alias("n"), F.sum("Occupancy").alias("occ"),
                    F.sum("Capacity").alias("cap")))
    zones = lots(spark, data_dir).where(F.col("Zone").isNotNull()).select("SystemCodeNumber", "Zone")
    agg = (per_lot.join(zones, "SystemCodeNumber")
           .groupBy(F.col("Zone").alias("zone"), "day")
           .agg(F.count(F.lit(1)).alias("lots"), F.sum("n").alias("readings"),
                F.sum("occ").alias("occupancy_sum"), F.sum("cap").alias("capacity_sum")))
    return agg.withColumn("load", F.when(F.col("capacity_sum") != 0,
                                         F.col("occupancy_sum") / F.col("capacity_sum")))


def zone_daily_price(spark: SparkSession, data_dir: str,
                     coef=DEFAULT_COEFFICIENTS) -> DataFrame:
    """Model 2 pooled per city zone: aggregates per (lot, day), joined to the
    register, then combined per (zone, day)."""
    valid = priceable_readings(raw_readings(spark, data_dir))
    per_lot = partial_aggregates(valid.withColumnRenamed("lot_id", "SystemCodeNumber"),
                                 ["SystemCodeNumber"])
    zones = lots(spark, data_dir).where(F.col("Zone").isNotNull()).select(
        "SystemCodeNumber", F.col("Zone").alias("zone"))
    aggs = finish_aggregates(combine_aggregates(per_lot.join(zones, "SystemCodeNumber"), ["zone"]))
    priced = aggs.withColumn("demand", demand_from_aggregates(coef))
    return priced.select("zone", "t", F.col("queue_count").alias("readings"), "demand",
                         linear_price(F.col("demand"), coef).alias("price"))


def occupancy_anomalies(spark: SparkSession, data_dir: str, min_readings: int = 10,
                        z_limit: float = 3.0) -> DataFrame:
    """Readings more than three standard deviations from their lot's usual
    ratio at that hour of day."""
    r = measured(spark, data_dir, []).withColumn("hour", F.hour("ts"))
    stats = (r.groupBy("lot_id", "hour")
             .agg(F.count(F.lit(1)).alias("_n"), F.avg("ratio").alias("_mean"),
                  F.stddev_pop("ratio").alias("_sd"))
             .where((F.col("_n") >= min_readings) & (F.col("_sd") > 0)))
    stats = checked_broadcast(stats, MAX_BROADCAST_GROUPS)
    z = (F.col("ratio") - F.col("_mean")) / F.col("_sd")
    return (r.join(stats, ["lot_id", "hour"])
            .where(F.abs(F.col("ratio") - F.col("_mean")) > F.lit(z_limit) * F.col("_sd"))
            .select("reading_id", "lot_id", "ts", "ratio", z.alias("z")))


def smoothed_lot_price(spark: SparkSession, data_dir: str, weight: float = 0.3,
                       keep: float = 0.7) -> DataFrame:
    """Exponentially smoothed per-lot daily price, carried day to day.

    ``s = weight * price + keep * previous s``, starting from the first price.
    The recurrence runs per lot over its daily prices: one row per priced day,
    so a lot's series is bounded by the calendar, not by reading volume."""
    ship_package(spark)
    daily = lot_daily_price_frame(raw_readings(spark, data_dir)).select("lot_id", "t", "price")

    def smooth(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("t")
        out, s = [], None
        for p in pdf["price"].tolist():
            s = p if s is None else weight * p + keep * s
            out.append(s)
        return pdf.assign(smoothed=out)

    return daily.groupBy("lot_id").applyInPandas(
        smooth, "lot_id string, t timestamp_ntz, price double, smoothed double")
