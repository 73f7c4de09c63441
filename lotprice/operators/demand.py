"""Model 2: the daily demand price.

One tumbling calendar-day window per group (all lots pooled, or per lot, or
per zone). The eight aggregates are plain partial/final hash aggregates, so the
shuffle carries one small row per group and map partition, whatever the skew
of lots. The window is expressed as a group on the day-end timestamp: for a
one-day tumbling window aligned to midnight this equals ``window(ts, '1 day')``
and keeps the timestamps zone-less.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotprice.functions.pricing import (
    DEFAULT_COEFFICIENTS,
    DemandCoefficients,
    demand_score,
    linear_price,
    scaled_price,
)
from lotprice.functions.times import day_end

# Exact type of a weight sum: wide enough for any realistic count of readings
# and fixed, so partial aggregates can be stored and combined again.
WEIGHT_SUM_TYPE = "decimal(38,10)"

AGGREGATE_COLUMNS = ["occ_max", "occ_min", "cap", "queue_sum", "queue_count",
                     "traffic_sum", "special_max", "vweight_sum"]


def partial_aggregates(df: DataFrame, keys: Sequence[str] = (), ts: str = "ts",
                       occupancy: str = "Occupancy", capacity: str = "Capacity",
                       queue: str = "QueueLength", traffic: str = "traffic",
                       special: str = "IsSpecialDay", weight: str = "weight_dec") -> DataFrame:
    """The daily window's aggregates with the weight sum kept as an exact
    decimal (``vweight_dec``), so they can be combined again (per lot first,
    then per zone) without depending on summation order."""
    return (df.groupBy(*keys, day_end(ts).alias("t"))
            .agg(F.max(occupancy).alias("occ_max"),
                 F.min(occupancy).alias("occ_min"),
                 F.max(capacity).alias("cap"),
                 F.sum(queue).alias("queue_sum"),
                 F.count(F.lit(1)).alias("queue_count"),
                 F.sum(traffic).alias("traffic_sum"),
                 F.max(special).alias("special_max"),
                 F.sum(weight).cast(WEIGHT_SUM_TYPE).alias("vweight_dec")))


def combine_aggregates(partials: DataFrame, keys: Sequence[str], *others: Column) -> DataFrame:
    """Re-aggregate partial daily aggregates to coarser ``keys`` (plus ``t``),
    with ``others`` as further aggregates."""
    return (partials.groupBy(*keys, "t")
            .agg(F.max("occ_max").alias("occ_max"), F.min("occ_min").alias("occ_min"),
                 F.max("cap").alias("cap"), F.sum("queue_sum").alias("queue_sum"),
                 F.sum("queue_count").alias("queue_count"),
                 F.sum("traffic_sum").alias("traffic_sum"),
                 F.max("special_max").alias("special_max"),
                 F.sum("vweight_dec").cast(WEIGHT_SUM_TYPE).alias("vweight_dec"), *others))


def finish_aggregates(partials: DataFrame) -> DataFrame:
    return partials.withColumn("vweight_sum", F.col("vweight_dec").cast("double")).drop("vweight_dec")


def daily_aggregates(df: DataFrame, keys: Sequence[str] = (), **columns) -> DataFrame:
    """The eight aggregates of the daily window, one row per key and day.

    ``t`` is the midnight that ends the day. The ``weight`` column should be an
    exact decimal, so ``vweight_sum`` does not depend on summation order.
    """
    return finish_aggregates(partial_aggregates(df, keys, **columns))


def demand_from_aggregates(coef: DemandCoefficients = DEFAULT_COEFFICIENTS,
                           empty_defaults: bool = False) -> Column:
    return demand_score("occ_max", "occ_min", "cap", "queue_sum", "queue_count",
                        "traffic_sum", "special_max", "vweight_sum", coef, empty_defaults)


Pricer = Callable[[Column, DemandCoefficients], Column]
# A caller's own rule: the eight aggregates of a day, by name, to its price.
PriceRule = Callable[..., Column]


def with_price(aggs: DataFrame, coef: DemandCoefficients = DEFAULT_COEFFICIENTS,
               pricer: Pricer = scaled_price, keep_demand: bool = False,
               empty_defaults: bool = False, rule: PriceRule | None = None) -> DataFrame:
    """Add ``price`` (and ``demand`` when ``keep_demand``) to daily aggregates.

    ``pricer`` maps the demand column to a price. ``rule`` replaces the whole
    pricing instead: it gets the columns of AGGREGATE_COLUMNS as keyword
    arguments, and no coefficient, base price or bound is applied to its result.
    Both may be any column function, a ``F.udf`` or a ``F.pandas_udf`` wrapper.
    """
    out = aggs.withColumn("demand", demand_from_aggregates(coef, empty_defaults))
    price = rule(**{c: F.col(c) for c in AGGREGATE_COLUMNS}) if rule else pricer(F.col("demand"), coef)
    out = out.withColumn("price", price)
    return out if keep_demand else out.drop("demand")


def pooled_daily_price(priceable: DataFrame, coef: DemandCoefficients = DEFAULT_COEFFICIENTS,
                       keys: Sequence[str] = (), rule: PriceRule | None = None) -> DataFrame:
    """Model 2: one price per day, all lots pooled (or per ``keys``)."""
    return with_price(daily_aggregates(priceable, keys), coef, scaled_price, rule=rule).select(
        *keys, "t", *AGGREGATE_COLUMNS, "price")


def grouped_daily_price(priceable: DataFrame, keys: Sequence[str],
                        coef: DemandCoefficients = DEFAULT_COEFFICIENTS,
                        pricer: Pricer = linear_price, rule: PriceRule | None = None) -> DataFrame:
    """Model 2 per group and day: ``keys, t, readings, demand, price``."""
    aggs = daily_aggregates(priceable, keys)
    return (with_price(aggs, coef, pricer, keep_demand=True, rule=rule)
            .select(*keys, "t", F.col("queue_count").alias("readings"), "demand", "price"))
