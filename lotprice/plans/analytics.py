"""Sketch-based summaries and fitted models over the readings."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from lotprice.functions.times import day_end
from lotprice.operators.demand import partial_aggregates
from lotprice.operators.models import kmeans, least_squares
from lotprice.operators.ordering import reliable_checkpoint
from lotprice.operators.readings import prepared, selected
from lotprice.plans.common import raw_readings
from lotprice.plans.daily import priceable_readings

MEASURED = ["lot_id", "ts", "Occupancy", "Capacity"]


def approx_active_lots_daily(spark: SparkSession, data_dir: str, lg_k: int = 16) -> DataFrame:
    """Approximate distinct lots reporting per day, from mergeable HLL sketches.

    With ``lg_k`` 16 the relative standard error is about 0.4%, and small
    counts are held as exact coupon lists inside the sketch. Repeated readings
    count once in a sketch anyway."""
    r = selected(raw_readings(spark, data_dir), ["lot_id"])
    return (r.groupBy(F.to_date("ts").alias("day"))
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("lot_id", lg_k)).alias("active_lots"))
            .where(F.col("day").isNotNull()))


def occupancy_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile ratio per lot.

    ``percentile_approx`` returns values taken from the data with rank error
    at most ``1 / accuracy``; its summaries merge map-side, so a busy lot
    does not concentrate in one task."""
    r = prepared(raw_readings(spark, data_dir), require=["lot_id", "Occupancy", "Capacity"],
                 columns=["lot_id", "ratio"])
    q = F.percentile_approx("ratio", [0.5, 0.9, 0.99], accuracy)
    return (r.groupBy("lot_id").agg(F.count(F.lit(1)).alias("readings"), q.alias("q"))
            .select("lot_id", "readings", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                    F.col("q")[2].alias("p99")))


def queue_heavy_hitters(spark: SparkSession, data_dir: str, threshold: float = 0.0175) -> DataFrame:
    """Lots holding the largest shares of all queued vehicles.

    One aggregation pass gives each lot's queue total (combined map-side);
    the grand total joins back as a single broadcast row."""
    r = prepared(raw_readings(spark, data_dir), require=["lot_id"],
                 columns=["lot_id", "QueueLength"]).where(F.col("QueueLength") > 0)
    per_lot = r.groupBy("lot_id").agg(F.sum("QueueLength").alias("q")).withColumn("_one", F.lit(1))
    total = r.agg(F.sum("QueueLength").alias("total")).withColumn("_one", F.lit(1))
    shares = per_lot.join(F.broadcast(total), "_one").select(
        "lot_id", (F.col("q") / F.col("total")).alias("share"))
    return shares.where(F.col("share") >= threshold)


def hourly_profiles(raw: DataFrame) -> DataFrame:
    """Per lot a 24-value profile (array): mean ratio per hour of day, the
    lot's overall mean where an hour has no readings."""
    r = prepared(raw, require=MEASURED, columns=["lot_id", "ts", "ratio"])
    hours = r.withColumn("_h", F.hour("ts"))
    wide = hours.groupBy("lot_id").agg(
        F.avg("ratio").alias("_all"),
        *[F.avg(F.when(F.col("_h") == h, F.col("ratio"))).alias(f"h{h}") for h in range(24)])
    return wide.select("lot_id", F.array(*[F.coalesce(f"h{h}", "_all") for h in range(24)])
                       .alias("profile"))


def lot_profile_clusters(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """k-means (k = 5) of lots by daily occupancy shape, started from the
    profiles of the ``k`` smallest lot codes."""
    # One row per lot: materialised once, then scanned by every iteration.
    profiles = reliable_checkpoint(hourly_profiles(raw_readings(spark, data_dir)))
    seeds = profiles.orderBy("lot_id").limit(k).collect()
    initial = np.array([row["profile"] for row in seeds])
    assigned, _ = kmeans(profiles, "profile", initial)
    return assigned.select("lot_id", F.col("cluster").cast("int"),
                           F.sqrt("sq_distance").alias("distance"))


def demand_coefficient_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares weights of the five demand features for predicting a
    lot's next-day mean occupancy ratio."""
    valid = priceable_readings(raw_readings(spark, data_dir), with_lot=True)
    aggs = reliable_checkpoint(partial_aggregates(valid, ["lot_id"]).join(
        valid.groupBy("lot_id", day_end("ts").alias("t")).agg(F.avg("Occupancy").alias("_mocc")),
        ["lot_id", "t"]))
    c = F.when(F.col("cap") == 0, F.lit(1)).otherwise(F.col("cap"))
    n = F.col("queue_count")
    days = aggs.select(
        "lot_id", "t",
        ((F.col("occ_max") + F.col("occ_min")) / 2 / c).alias("occupancy"),
        (F.col("queue_sum") / n).alias("queue"), (F.col("traffic_sum") / n).alias("traffic"),
        F.col("special_max").cast("double").alias("special"),
        (F.col("vweight_dec").cast("double") / n).alias("vehicle"),
        (F.col("_mocc") / c).alias("_ratio"))
    nxt = days.select("lot_id", F.date_sub(F.col("t"), 1).cast("timestamp_ntz").alias("t"),
                      F.col("_ratio").alias("target"))
    data = days.join(nxt, ["lot_id", "t"])
    fit = least_squares(data, ["occupancy", "queue", "traffic", "special", "vehicle"], "target")
    order = ["intercept", "occupancy", "queue", "traffic", "special", "vehicle", "r2", "rows"]
    return spark.createDataFrame([(t, fit[t]) for t in order], "term string, value double")


# Candidate blends of (same weekday-hour over the last 4 weeks, hour of day
# over all history, weekday-hour over all history); the first is the
# seasonal-naive baseline itself, so the chosen blend never does worse than
# the baseline on the validation window.
BLENDS = [(1.0, 0.0, 0.0), (0.0, 1.0, 0.0), (0.0, 0.0, 1.0), (0.5, 0.5, 0.0), (0.5, 0.0, 0.5),
          (0.0, 0.5, 0.5), (1 / 3, 1 / 3, 1 / 3), (0.25, 0.5, 0.25), (0.25, 0.25, 0.5),
          (0.5, 0.25, 0.25)]


def _seasonal_means(hours: DataFrame, starts: dict[str, Column], first: Column) -> DataFrame:
    """Per lot, weekday and hour of day: its ``targets`` (hours from ``first`` on) and,
    for each of ``starts``, the three forecast components from earlier hours.

    ``hours`` has ``total`` and ``n``, the sum and number of ratios in each hour of a
    lot. A lot's few rows stay in one task, so all means need one shuffle."""
    at, sums = F.col("hour_start"), []
    for name, start in starts.items():
        recent = (at < start) & (at >= start - F.expr("INTERVAL 28 DAYS"))
        sums += [F.sum(F.when(known, F.col(value))).alias(f"{name}_{which}_{value}")
                 for which, known in (("all", at < start), ("recent", recent)) for value in ("total", "n")]
    target = F.struct("hour_start", (F.col("total") / F.col("n")).alias("actual"))
    slots = (hours.repartition("lot_id")
             .groupBy("lot_id", F.weekday(at).alias("wd"), F.hour(at).alias("hr"))
             .agg(*sums, F.collect_list(F.when(at >= first, target)).alias("targets")))
    everywhere = hours.agg(*[F.sum(F.when(at < start, F.col(value))).alias(f"{name}_{value}")
                             for name, start in starts.items() for value in ("total", "n")]).first()

    def mean(name: str, which: str, *keys: str) -> Column:
        total, n = (F.col(f"{name}_{which}_{value}") for value in ("total", "n"))
        if keys:
            total, n = (F.sum(column).over(Window.partitionBy(*keys)) for column in (total, n))
        return total / n

    def components(name: str) -> Column:
        known = everywhere[f"{name}_n"]
        fallback = F.coalesce(mean(name, "all", "lot_id"), F.lit(everywhere[f"{name}_total"] / known if known else 0.0))
        means = (mean(name, "recent"), mean(name, "all", "lot_id", "hr"), mean(name, "all"))
        return F.struct(*[F.coalesce(m, fallback).alias(f"c{i}") for i, m in enumerate(means)]).alias(name)

    return slots.select("lot_id", "targets", *map(components, starts))


def _blend(w) -> Column:
    return (F.lit(w[0]) * F.col("c0") + F.lit(w[1]) * F.col("c1") + F.lit(w[2]) * F.col("c2"))


def occupancy_forecast(spark: SparkSession, data_dir: str, horizon_days: int = 14) -> DataFrame:
    """Forecast each lot's hourly mean ratio for the last ``horizon_days`` days.

    The forecast blends three seasonal means computed before the cut-off; the
    blend is chosen by mean absolute error on the ``horizon_days`` before the
    cut-off (refitting the components on data before that window)."""
    r = prepared(raw_readings(spark, data_dir), require=MEASURED,
                 columns=["lot_id", "ts", "ratio"])
    # Readings are read once; all means are taken from the sums of their hours.
    hours = reliable_checkpoint(r.groupBy("lot_id", F.date_trunc("hour", "ts").cast("timestamp_ntz").alias("hour_start"))
                                .agg(F.sum("ratio").alias("total"), F.count(F.lit(1)).alias("n")))
    last = hours.agg(F.max("hour_start")).first()[0]
    cutoff = (np.datetime64(last.date()) + np.timedelta64(1 - horizon_days, "D")).astype(object)
    inner = (np.datetime64(cutoff) - np.timedelta64(horizon_days, "D")).astype(object)
    cutoff = F.lit(cutoff).cast("timestamp_ntz")
    inner = F.lit(inner).cast("timestamp_ntz")

    final = F.col("target.hour_start") >= cutoff
    scored = reliable_checkpoint(
        _seasonal_means(hours, {"validation": inner, "forecast": cutoff}, inner)
        .withColumn("target", F.explode("targets"))
        .select("lot_id", "target.*", final.alias("final"), F.when(final, F.col("forecast")).otherwise(F.col("validation")).alias("c"))
        .select("lot_id", "hour_start", "actual", "final", "c.*"))
    errors = scored.where(~F.col("final")).agg(
        *[F.avg(F.abs(_blend(w) - F.col("actual"))).alias(f"e{i}") for i, w in enumerate(BLENDS)]).first()
    choices = [(errors[f"e{i}"], i) for i in range(len(BLENDS)) if errors[f"e{i}"] is not None]
    best = BLENDS[min(choices)[1]] if choices else BLENDS[0]
    return scored.where("final").select("lot_id", F.col("hour_start").cast("timestamp"), "actual", _blend(best).alias("predicted"))
