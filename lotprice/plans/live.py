"""Backtests of the live jobs: each streaming job reads the stored feed, and its
sink is returned as a table.

Jobs that depend on the order of arrival get the feed as files in that order, one
for each micro-batch. The others read the table's own files.

Every call is a run of its own, with new folders for checkpoint, state and
sinks, so it always covers the whole feed as it is stored now.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotprice.operators.demand import PriceRule
from lotprice.plans.common import feed, run_path
from lotprice.sources.tables import table_path
from lotprice.streaming import jobs
from lotprice.streaming.feed import arrange_feed


# Readings in a micro-batch of jobs that make several rows of each or keep a lot's together.
SMALL_BATCH = 2_000_000


def _run(spark: SparkSession, data_dir: str, name: str, start, in_order: bool = False,
         rows_per_file: int = 5_000_000, **kwargs) -> str:
    root = run_path(spark, f"live/{name}")
    # As a pattern the path may name one file or a folder of files.
    source = table_path(data_dir, "feature_stream")[:-1] + "[t]"
    if in_order:
        source = f"{root}/feed"
        arrange_feed(feed(spark, data_dir), source, rows_per_file)
    query = start(spark, source, root, **kwargs)
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
    return root


def sink_rows(spark: SparkSession, root: str, name: str, schema: str) -> DataFrame:
    try:
        return spark.read.parquet(f"{root}/sink/{name}")
    except Exception as exc:  # an empty sink folder has no files to infer from
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return spark.createDataFrame([], schema)
        raise


def stream_time_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live parse of the feed's event time and midnight day key."""
    root = _run(spark, data_dir, "time_parse", jobs.start_time_parse)
    return spark.read.parquet(f"{root}/sink/time_parse").select(
        "reading_id", "received_at", "Timestamp", "t", "day")


def stream_raw_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live landing of the raw feed, partitioned by event day."""
    root = _run(spark, data_dir, "raw_archive", jobs.start_raw_archive)
    return spark.read.parquet(f"{root}/sink/raw_archive").select(
        "reading_id", "lot_id", "Timestamp", "Occupancy", "Capacity", "QueueLength", "Traffic",
        "IsSpecialDay", "VehicleWeight", "received_at", "event_day")


def stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live typed ingest: valid and rejected deliveries, from both their folders."""
    root = _run(spark, data_dir, "ingest", jobs.start_ingest)
    return spark.read.parquet(f"{root}/sink/ingest").select("reading_id", "lot_id", "received_at", "ts", "day", "status")


def stream_dedup_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live first-delivery dedup of the at-least-once feed."""
    root = _run(spark, data_dir, "dedup", jobs.start_dedup, in_order=True)
    return spark.read.parquet(f"{root}/sink/dedup")


def stream_overfull_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live alerts for full lots and queues at 90% occupancy."""
    root = _run(spark, data_dir, "overfull_alerts", jobs.start_overfull_alerts, in_order=True)
    schema = ("reading_id bigint, lot_id string, ts timestamp_ntz, received_at timestamp, "
              "kind string, ratio double, QueueLength bigint")
    return sink_rows(spark, root, "overfull_alerts", schema)


def stream_congestion_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live congestion sessions (90% or more, closed after 30 idle minutes)."""
    root = _run(spark, data_dir, "congestion_sessions", jobs.start_congestion_sessions, in_order=True)
    schema = ("lot_id string, session_start timestamp_ntz, session_end timestamp_ntz, "
              "readings bigint, peak_ratio double, max_queue bigint")
    return sink_rows(spark, root, "congestion_sessions", schema)


DAILY_SCHEMA = ("t timestamp_ntz, occ_max bigint, occ_min bigint, cap bigint, queue_sum bigint, "
                "queue_count bigint, traffic_sum bigint, special_max bigint, vweight_sum double, "
                "price double")
LATE_SCHEMA = ("reading_id bigint, lot_id string, ts timestamp_ntz, received_at timestamp, "
               "watermark timestamp_ntz, lateness_seconds bigint")


def stream_daily_price(spark: SparkSession, data_dir: str, rule: PriceRule | None = None) -> DataFrame:
    """Live pooled daily price, each day emitted once when it closes. ``rule``
    replaces the pricing."""
    root = _run(spark, data_dir, "daily_price", jobs.start_daily_price, in_order=True, rule=rule)
    return sink_rows(spark, root, "daily_price", DAILY_SCHEMA).select(
        "t", "occ_max", "occ_min", "cap", "queue_sum", "queue_count", "traffic_sum",
        "special_max", "vweight_sum", "price")


def stream_late_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The readings the live daily pricer ignored because their day had closed."""
    root = _run(spark, data_dir, "late_rows", jobs.start_late_rows, in_order=True)
    return sink_rows(spark, root, "late_rows", LATE_SCHEMA).select(
        "reading_id", "lot_id", "ts", "received_at", "watermark",
        F.col("lateness_seconds").cast("bigint"))


def stream_lot_daily_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live per-lot daily price, each lot-day emitted once when it closes."""
    root = _run(spark, data_dir, "lot_daily_price", jobs.start_daily_price, in_order=True, keys=("lot_id",))
    return sink_rows(spark, root, "lot_daily_price",
                 "lot_id string, t timestamp_ntz, readings bigint, demand double, price double")


def stream_sliding_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live per-lot occupancy over one-hour windows sliding every 15 minutes."""
    root = _run(spark, data_dir, "sliding", jobs.start_sliding_occupancy, in_order=True, rows_per_file=SMALL_BATCH)
    return sink_rows(spark, root, "sliding_occupancy",
                 "lot_id string, window_start timestamp_ntz, window_end timestamp_ntz, "
                 "readings bigint, mean_ratio double, max_occupancy bigint")


def stream_running_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live Model 1 with a 10-minute delay."""
    root = _run(spark, data_dir, "running", jobs.start_running_price, in_order=True, rows_per_file=SMALL_BATCH)
    return sink_rows(spark, root, "running_price",
                 "reading_id bigint, lot_id string, ts timestamp_ntz, price double")


def stream_combined_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both models' live prices, from the one sink they share."""
    root = _run(spark, data_dir, "combined_prices", jobs.start_combined_prices, in_order=True)
    return sink_rows(spark, root, "combined_prices",
                     "model string, lot_id string, reading_id bigint, t timestamp_ntz, price double")


def stream_lot_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """The live status board after the feed has been read."""
    root = _run(spark, data_dir, "status", jobs.start_lot_status, in_order=True)
    return spark.read.parquet(f"{root}/board").select(
        "lot_id", "ts", "reading_id", "Occupancy", "Capacity", "QueueLength",
        (F.col("Capacity") - F.col("Occupancy")).alias("free"), "readings")
