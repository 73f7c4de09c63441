"""Daily prices under a pricing rule supplied by the caller."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lotprice.functions.pricing import safe_capacity
from lotprice.operators.demand import PriceRule
from lotprice.plans.daily import daily_price, lot_daily_price
from lotprice.plans.live import stream_daily_price


def swing_price(occ_max: Column, occ_min: Column, cap: Column, queue_sum: Column, queue_count: Column,
                traffic_sum: Column, special_max: Column, vweight_sum: Column) -> Column:
    """A rule that charges for how far occupancy swings within the day, for
    queues and traffic, and for heavy vehicles on special days."""
    return (8 + 4 * (occ_max - occ_min) / safe_capacity(cap) + (queue_sum + traffic_sum) / queue_count
            + special_max * vweight_sum / queue_count)


def caller_pricing_function(spark: SparkSession, data_dir: str, rule: PriceRule = swing_price) -> DataFrame:
    """The pooled, per-lot and live daily prices under one ``rule``."""
    jobs = {"pooled": daily_price, "lot": lot_daily_price, "live": stream_daily_price}
    result = None
    for name, job in jobs.items():
        prices = job(spark, data_dir, rule=rule)
        lot = F.col("lot_id") if name == "lot" else F.lit(None).cast("string").alias("lot_id")
        rows = prices.select(F.lit(name).alias("job"), lot, "t", "price")
        result = rows if result is None else result.unionByName(rows)
    return result
