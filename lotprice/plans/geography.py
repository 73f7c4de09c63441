"""Jobs that use the lots' positions: nearest lots and competitor prices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from lotprice.operators.ordering import reliable_checkpoint
from lotprice.operators.readings import prepared
from lotprice.operators.spatial import nearest_neighbours, pairs_within
from lotprice.plans.common import lots, raw_readings
from lotprice.plans.daily import lot_daily_price_frame


def positions(spark: SparkSession, data_dir: str) -> DataFrame:
    return (lots(spark, data_dir)
            .where(F.col("Latitude").isNotNull() & F.col("Longitude").isNotNull())
            .select(F.col("SystemCodeNumber").alias("lot_id"), F.col("Latitude").alias("lat"),
                    F.col("Longitude").alias("lon")))


def nearest_lots(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """For each registered lot with a position, its ``k`` nearest other lots."""
    return nearest_neighbours(positions(spark, data_dir), k).select(
        "lot_id", "rank", F.col("neighbour").alias("neighbour_id"), "distance_km")


def competitor_price(spark: SparkSession, data_dir: str, radius_km: float = 0.5) -> DataFrame:
    """For each priced lot and day, the mean price of other lots within
    ``radius_km`` on the same day. Neighbours are found once among the lots."""
    places = positions(spark, data_dir)
    priced = reliable_checkpoint(
        lot_daily_price_frame(raw_readings(spark, data_dir))
        .select("lot_id", "t", F.col("price").alias("own_price"))
        .join(places.select("lot_id"), "lot_id"))
    pairs = pairs_within(places, places, radius_km).select("lot_id", "neighbour")
    around = (pairs.join(priced.withColumnRenamed("lot_id", "neighbour"), "neighbour")
              .groupBy("lot_id", "t")
              .agg(F.count(F.lit(1)).alias("neighbours"),
                   F.avg("own_price").alias("neighbour_price")))
    return (priced.join(around, ["lot_id", "t"], "left")
            .select("lot_id", "t", "own_price",
                    F.coalesce("neighbours", F.lit(0).cast("bigint")).alias("neighbours"),
                    "neighbour_price"))


def zone_competitor_index(spark: SparkSession, data_dir: str, radius_km: float = 0.5,
                          tolerance: float = 0.5) -> DataFrame:
    """Each lot's daily price relative to the mean of its neighbours, with the
    lot's zone; ``far`` marks prices more than ``tolerance`` away from it."""
    zones = lots(spark, data_dir).select(F.col("SystemCodeNumber").alias("lot_id"), F.col("Zone").alias("zone"))
    own, other = F.col("own_price"), F.col("neighbour_price")
    return (competitor_price(spark, data_dir, radius_km).join(zones, "lot_id")
            .select("zone", "t", "lot_id", "own_price", "neighbour_price", (own / other).alias("price_index"),
                    F.coalesce(F.abs(own - other) > tolerance, F.lit(False)).alias("far")))


def full_lot_redirects(spark: SparkSession, data_dir: str, radius_km: float = 0.5) -> DataFrame:
    """For each reading of a full lot, the nearest lot within ``radius_km`` that
    has free bays at that moment by its latest reading of the day.

    Readings are first reduced to each lot's state per second, and so are the
    moments at which a full lot asks its neighbours. What one lot has in a day is
    then bounded by the clock, however often it reports.
    """
    places = positions(spark, data_dir)
    readings = reliable_checkpoint(
        prepared(raw_readings(spark, data_dir), require=["lot_id", "ts", "Occupancy", "Capacity"],
                 columns=["lot_id", "ts", "Occupancy", "Capacity"])
        .join(places.select("lot_id"), "lot_id"))
    full = (readings.where((F.col("Capacity") > 0) & (F.col("Occupancy") >= F.col("Capacity")))
            .select("reading_id", "lot_id", "ts"))

    free = F.col("Capacity") - F.col("Occupancy")
    states = readings.groupBy(F.col("lot_id").alias("target_lot"), "ts").agg(
        F.max_by(free, "reading_id").alias("free_bays"))
    near = pairs_within(places, places, radius_km).select("lot_id", F.col("neighbour").alias("target_lot"), "distance_km")
    asked = (full.select("lot_id", "ts").distinct().join(near, "lot_id")
             .groupBy("target_lot", "ts").agg(F.collect_list(F.struct("lot_id", "distance_km")).alias("askers")))
    # The default frame includes the rows of the same second.
    so_far = Window.partitionBy("target_lot", F.to_date("ts")).orderBy("ts")
    offers = (states.unionByName(asked, allowMissingColumns=True)
              .withColumn("free_bays", F.last("free_bays", ignorenulls=True).over(so_far))
              .where(F.col("askers").isNotNull() & (F.col("free_bays") > 0))
              .select("target_lot", "ts", "free_bays", F.inline("askers")))
    nearest = offers.groupBy("lot_id", "ts").agg(
        F.min(F.struct("distance_km", "target_lot", "free_bays")).alias("best"))
    return full.join(nearest, ["lot_id", "ts"], "left").select(
        "reading_id", "lot_id", "ts", "best.target_lot", "best.distance_km", "best.free_bays")
