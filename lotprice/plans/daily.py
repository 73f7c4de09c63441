"""Model 2 jobs: daily demand prices and what drives them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from lotprice.functions.pricing import (
    DEFAULT_COEFFICIENTS,
    DemandCoefficients,
    clamp,
    linear_raw_price,
    scaled_price,
)
from lotprice.operators.demand import (
    AGGREGATE_COLUMNS,
    PriceRule,
    daily_aggregates,
    demand_from_aggregates,
    grouped_daily_price,
    pooled_daily_price,
    with_price,
)
from lotprice.operators.readings import priceable
from lotprice.plans.common import publish, raw_readings

_INPUTS = ["lot_id", "ts", "Occupancy", "Capacity", "QueueLength", "traffic",
           "IsSpecialDay", "weight_dec"]


def priceable_readings(raw: DataFrame, with_lot: bool = False) -> DataFrame:
    """Deduplicated readings with every Model 2 input present."""
    return priceable(raw, columns=_INPUTS, with_lot=with_lot)


def daily_price_frame(raw: DataFrame, coef: DemandCoefficients = DEFAULT_COEFFICIENTS,
                      rule: PriceRule | None = None) -> DataFrame:
    return pooled_daily_price(priceable_readings(raw), coef, rule=rule)


def daily_price(spark: SparkSession, data_dir: str, rule: PriceRule | None = None) -> DataFrame:
    """Model 2 pooled over all lots: one price per day; writes the price table.
    ``rule`` replaces the pricing (see ``operators.demand.with_price``)."""
    return publish(daily_price_frame(raw_readings(spark, data_dir), rule=rule), "daily_price")


def daily_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """The eight daily aggregates plus the midrange and the three means."""
    aggs = daily_aggregates(priceable_readings(raw_readings(spark, data_dir)))
    n = F.col("queue_count")
    return aggs.select(
        "t", *AGGREGATE_COLUMNS,
        ((F.col("occ_max") + F.col("occ_min")) / 2).alias("midrange"),
        (F.col("queue_sum") / n).alias("queue_avg"),
        (F.col("traffic_sum") / n).alias("traffic_avg"),
        (F.col("vweight_sum") / n).alias("vweight_avg"))


def lot_daily_price_frame(raw: DataFrame, coef: DemandCoefficients = DEFAULT_COEFFICIENTS,
                          rule: PriceRule | None = None) -> DataFrame:
    return grouped_daily_price(priceable_readings(raw, with_lot=True), ["lot_id"], coef, rule=rule)


def lot_daily_price(spark: SparkSession, data_dir: str, rule: PriceRule | None = None) -> DataFrame:
    """Model 2 per lot and day; writes the table partitioned by day. Rows are
    gathered by day first, so that a day has few files."""
    df = lot_daily_price_frame(raw_readings(spark, data_dir), rule=rule)
    stored = publish(df.withColumn("day", F.to_date(F.date_sub(F.col("t"), 1))).repartition("day"),
                     "lot_daily_price", partition_by=["day"])
    return stored.select("lot_id", "t", "readings", "demand", "price")


def custom_pricer(spark: SparkSession, data_dir: str,
                  coef: DemandCoefficients = DemandCoefficients(
                      alpha=1.5, beta=0.25, gamma=-0.5, delta=3.0, lam=0.2, base=8.0,
                      floor_factor=0.5, ceiling_factor=2.5)) -> DataFrame:
    """Pooled daily price with caller-chosen coefficients, base and bounds."""
    aggs = daily_aggregates(priceable_readings(raw_readings(spark, data_dir)))
    return with_price(aggs, coef, scaled_price, keep_demand=True).select("t", "demand", "price")


def demand_score(spark: SparkSession, data_dir: str,
                 coef: DemandCoefficients = DEFAULT_COEFFICIENTS) -> DataFrame:
    """Per lot and day, each weighted term of the demand score and their sum."""
    aggs = daily_aggregates(priceable_readings(raw_readings(spark, data_dir), with_lot=True),
                            ["lot_id"])
    c = F.when(F.col("cap") == 0, F.lit(1)).otherwise(F.col("cap"))
    n = F.col("queue_count")
    terms = aggs.select(
        "lot_id", "t",
        (F.lit(coef.alpha) * (F.col("occ_max") + F.col("occ_min")) / 2 / c).alias("occupancy_term"),
        (F.lit(coef.beta) * (F.col("queue_sum") / n)).alias("queue_term"),
        (F.lit(coef.gamma) * (F.col("traffic_sum") / n)).alias("traffic_term"),
        (F.lit(coef.delta) * F.col("special_max")).alias("special_term"),
        (F.col("vweight_sum") / n).alias("vehicle_term"))
    return terms.withColumn("demand", F.col("occupancy_term") + F.col("queue_term")
                            + F.col("traffic_term") + F.col("special_term")
                            + F.col("vehicle_term"))


def price_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """The time-ordered (t, price) series of pooled daily prices with a position.

    One row per day: the window below runs over the handful of daily rows.
    """
    aggs = daily_aggregates(priceable_readings(raw_readings(spark, data_dir)))
    priced = with_price(aggs, DEFAULT_COEFFICIENTS,
                        lambda d, c: clamp(linear_raw_price(d, c), c.floor, c.ceiling))
    return priced.select(F.row_number().over(Window.orderBy("t")).cast("bigint").alias("position"),
                         "t", "price")


def price_clamp_days(spark: SparkSession, data_dir: str,
                     coef: DemandCoefficients = DEFAULT_COEFFICIENTS) -> DataFrame:
    """Lot-days whose per-lot daily price hit the floor or the ceiling."""
    aggs = daily_aggregates(priceable_readings(raw_readings(spark, data_dir), with_lot=True),
                            ["lot_id"])
    raw_price = linear_raw_price(demand_from_aggregates(coef), coef)
    return (aggs.select("lot_id", "t", raw_price.alias("raw_price"))
            .where((F.col("raw_price") < coef.floor) | (F.col("raw_price") > coef.ceiling))
            .withColumn("bound", F.when(F.col("raw_price") < coef.floor, "floor")
                        .otherwise("ceiling")))
