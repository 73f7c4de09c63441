"""Keep the per-lot daily price table current as readings arrive in batches.

Readings themselves are not kept. A batch leaves two things in the store, both
partitioned by day and batch: the ids that it was the first to deliver, and its
totals per lot. Totals of all batches add up to a day's price, so a late reading
costs one small row of totals, however many readings its day has.

A batch replaces its own partitions only, and compares its ids with those of
other batches only. So a batch that was stopped half-way, or is applied again,
gives the same result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotprice.functions.pricing import DEFAULT_COEFFICIENTS, DemandCoefficients, linear_price
from lotprice.operators.demand import combine_aggregates, finish_aggregates, partial_aggregates, with_price
from lotprice.operators.tables import path_exists, replace_partitions
from lotprice.plans.daily import priceable_readings


def apply_reading_batch(raw_batch: DataFrame, batch_no: int, store: str,
                        coef: DemandCoefficients = DEFAULT_COEFFICIENTS) -> DataFrame:
    """Fold one delivery batch of raw readings into the tables under ``store``
    and return the per-lot daily price table.

    A reading counts once, in the first batch that delivered it. Only the days
    of the batch's readings are read and rewritten."""
    spark = raw_batch.sparkSession
    readings = (priceable_readings(raw_batch, with_lot=True)
                .withColumn("day", F.to_date("ts")).withColumn("batch", F.lit(batch_no))).persist()
    days = [row["day"] for row in readings.select("day").distinct().collect()]
    ids = readings.select("reading_id", "day", "batch")
    if path_exists(spark, f"{store}/ids"):
        spark.catalog.refreshByPath(f"{store}/ids")
        others = (spark.read.schema(ids.schema).parquet(f"{store}/ids")
                  .where(F.col("day").isin(days) & (F.col("batch") != batch_no)))
        new = readings.join(others.select("day", "reading_id"), ["day", "reading_id"], "left_anti")
    else:
        new = readings
    replace_partitions(new.select(ids.columns), f"{store}/ids", ["day", "batch"])
    totals = replace_partitions(partial_aggregates(new, ["lot_id", "day", "batch"]), f"{store}/totals", ["day", "batch"])
    readings.unpersist()

    combined = combine_aggregates(totals.where(F.col("day").isin(days)), ["lot_id", "day"],
                                  F.count("*").alias("batches_touched"))
    prices = with_price(finish_aggregates(combined), coef, linear_price).select(
        "lot_id", "t", F.col("queue_count").alias("readings"), "price", "batches_touched", "day")
    return replace_partitions(prices, f"{store}/prices", ["day"]).drop("day")
