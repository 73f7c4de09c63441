"""Live jobs over the feature feed.

Each ``start_*`` function starts a streaming query and returns it. Queries
take ``trigger`` (default ``availableNow``: process what has arrived, then
stop; pass ``{"processingTime": "1 minute"}`` to keep running) and keep their
checkpoint and sinks under ``root``, so a restart resumes where the previous run
stopped.

Jobs whose rules depend on the order of arrival keep their state in the steps of
``streaming.keyed``. All append-only results go to Spark's own file sink, which
records what each micro-batch wrote: a restart neither loses nor repeats rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lotprice.functions.pricing import (
    DEFAULT_COEFFICIENTS,
    DemandCoefficients,
    linear_price,
    occupancy_ratio,
    safe_capacity,
    scaled_price,
)
from lotprice.functions.times import day_key, from_epoch_seconds, year_first_timestamp
from lotprice.operators.demand import AGGREGATE_COLUMNS, WEIGHT_SUM_TYPE, PriceRule, finish_aggregates, with_price
from lotprice.operators.running import RUNNING_RULE
from lotprice.operators.tables import upsert_partitions
from lotprice.streaming.feed import FEATURES, read_feed_stream
from lotprice.streaming.keyed import (
    SHARDS,
    closed_windows,
    first_deliveries,
    late_readings,
    lot_status,
    running_prices,
)

DEFAULT_TRIGGER = {"availableNow": True}


def _start(df: DataFrame, root: str, name: str, trigger: dict | None,
           batch_fn=None, sink_format: str = "parquet",
           partition_by: Sequence[str] = (), output_mode: str = "append") -> StreamingQuery:
    conf = df.sparkSession.conf
    tasks = conf.get("spark.sql.shuffle.partitions")
    # A query keeps the number it starts with. Every task of a keyed step runs a Python
    # process in each micro-batch, with or without a shard.
    conf.set("spark.sql.shuffle.partitions", min(int(tasks), SHARDS))
    try:
        return _write(df, root, name, trigger, batch_fn, sink_format, partition_by, output_mode)
    finally:
        conf.set("spark.sql.shuffle.partitions", tasks)


def _write(df: DataFrame, root: str, name: str, trigger: dict | None, batch_fn, sink_format: str,
           partition_by: Sequence[str], output_mode: str) -> StreamingQuery:
    writer = (df.writeStream
              .option("checkpointLocation", f"{root}/checkpoint/{name}")
              .trigger(**(trigger or DEFAULT_TRIGGER)))
    if batch_fn is not None:
        return writer.outputMode(output_mode).foreachBatch(batch_fn).start()
    writer = writer.outputMode("append").format(sink_format)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    return writer.start(f"{root}/sink/{name}")


def _with_ts(df: DataFrame) -> DataFrame:
    return df.withColumn("ts", year_first_timestamp("Timestamp"))


def _all_present(cols: Sequence[str]):
    cond = F.col("ts").isNotNull()
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


def _stream(spark: SparkSession, source: str | DataFrame, present: Sequence[str] = ()) -> DataFrame:
    """The feed with its event time ``ts``, without readings that lack it or one of
    ``present``. A row without an id, which ends the feed, stays."""
    stream = read_feed_stream(spark, source) if isinstance(source, str) else source
    return _with_ts(stream).where(_all_present(present) | F.col("reading_id").isNull())


# --- stateless streams -------------------------------------------------------

def start_time_parse(spark: SparkSession, source: str, root: str,
                     trigger: dict | None = None) -> StreamingQuery:
    """Parse the feed's event time and derive the day key, row by row."""
    df = _with_ts(read_feed_stream(spark, source)).select(
        "reading_id", "received_at", "Timestamp", F.col("ts").alias("t"),
        day_key("ts").alias("day"))
    return _start(df, root, "time_parse", trigger)


def start_raw_archive(spark: SparkSession, source: str, root: str,
                      trigger: dict | None = None) -> StreamingQuery:
    """Land every feed row unchanged, partitioned by its event day (null for
    unreadable times, in its own partition)."""
    df = read_feed_stream(spark, source).withColumn(
        "event_day", F.to_date(year_first_timestamp("Timestamp")))
    return _start(df, root, "raw_archive", trigger, partition_by=["event_day"])


def start_ingest(spark: SparkSession, source: str, root: str,
                 trigger: dict | None = None) -> StreamingQuery:
    """Typed ingest: every delivery is checked. Valid and rejected ones go to
    separate folders, ``status=ok`` and ``status=rejected``."""
    rows = _with_ts(read_feed_stream(spark, source)).withColumn("day", day_key("ts")).withColumn(
        "status", F.when(_all_present(FEATURES), "ok").otherwise("rejected"))
    return _start(rows, root, "ingest", trigger, partition_by=["status"])


def start_dedup(spark: SparkSession, source: str, root: str,
                trigger: dict | None = None) -> StreamingQuery:
    """Pass each reading on once, at its first arrival."""
    feed = read_feed_stream(spark, source)
    return _start(first_deliveries(_with_ts(feed)).select(*feed.columns), root, "dedup", trigger)


def start_overfull_alerts(spark: SparkSession, source: str, root: str,
                          trigger: dict | None = None) -> StreamingQuery:
    """Alert on readings at or above capacity, or queueing when 90% full."""
    cap, occ = F.col("Capacity"), F.col("Occupancy")
    full = (cap > 0) & occ.isNotNull() & (occ >= cap)
    queue = (cap > 0) & occ.isNotNull() & (F.col("QueueLength") > 0) & (occ >= F.lit(0.9) * cap)
    checked = _with_ts(read_feed_stream(spark, source)).select(
        "reading_id", "lot_id", "ts", F.col("ts").alias("time"), "received_at",
        F.when(full, "full").when(queue, "queue").alias("kind"), F.when(full | queue, occ / cap).alias("ratio"), "QueueLength")
    alerts = first_deliveries(checked).where(F.col("kind").isNotNull()).withColumnRenamed("time", "ts").select(
        "reading_id", "lot_id", "ts", "received_at", "kind", "ratio", "QueueLength")
    return _start(alerts, root, "overfull_alerts", trigger)


def start_congestion_sessions(spark: SparkSession, source: str, root: str,
                              gap: str = "30 minutes", threshold: float = 0.9,
                              trigger: dict | None = None) -> StreamingQuery:
    """Session windows per lot of readings at 90% or more, closed after
    ``gap`` without one; emitted once the watermark passes the session end."""
    df = _with_ts(read_feed_stream(spark, source))
    df = df.where(F.col("ts").isNotNull() & (F.col("Capacity") > 0)
                  & F.col("Occupancy").isNotNull())
    df = (df.withColumn("ratio", occupancy_ratio("Occupancy", "Capacity"))
          .where(F.col("ratio") >= threshold)
          .withColumn("event_time", F.col("ts").cast("timestamp"))
          .withWatermark("event_time", gap)
          .dropDuplicatesWithinWatermark(["reading_id"]))
    sessions = (df.groupBy("lot_id", F.session_window("event_time", gap).alias("s"))
                .agg(F.count(F.lit(1)).alias("readings"), F.max("ratio").alias("peak_ratio"),
                     F.max("QueueLength").alias("max_queue"))
                .select("lot_id", F.col("s.start").cast("timestamp_ntz").alias("session_start"),
                        F.col("s.end").cast("timestamp_ntz").alias("session_end"),
                        "readings", "peak_ratio", "max_queue"))
    return _start(sessions, root, "congestion_sessions", trigger)


# --- jobs that depend on the order of arrival ----------------------------------

DAY = 86400
DAY_AGGREGATES = {
    "occ_max": ("Occupancy", "max"), "occ_min": ("Occupancy", "min"), "cap": ("Capacity", "max"),
    "queue_sum": ("QueueLength", "sum"), "queue_count": ("one", "sum"), "traffic_sum": ("Traffic", "sum"),
    "special_max": ("IsSpecialDay", "max"), "weight_units": ("weight_units", "sum")}


def daily_prices(feed: DataFrame, keys: Sequence[str] = (), coef: DemandCoefficients = DEFAULT_COEFFICIENTS,
                 rule: PriceRule | None = None, in_time_order: bool = False) -> DataFrame:
    """Model 2 on a stream of complete readings: each closed day's price, once.

    ``keys=()`` pools all lots (the daily rule in its scaled form);
    ``keys=("lot_id",)`` prices each lot (linear form). ``rule`` replaces the
    pricing (see ``operators.demand.with_price``).
    """
    # Weights add up exactly as whole units of a ten-thousand-millionth.
    units = (F.col("VehicleWeight").cast("decimal(18,10)") * F.lit(Decimal(10**10))).cast("long")
    days = closed_windows(feed.withColumns({"one": F.lit(1).cast("long"), "weight_units": units}), DAY, DAY, keys,
                          DAY_AGGREGATES, in_time_order)
    days = finish_aggregates(
        days.withColumns({"t": from_epoch_seconds("end"),
                          "vweight_dec": (F.col("weight_units").cast("decimal(28,0)") / F.lit(Decimal(10**10))).cast(WEIGHT_SUM_TYPE)}))
    if keys:
        return with_price(days, coef, linear_price, keep_demand=True, rule=rule).select(
            *keys, "t", F.col("queue_count").alias("readings"), "demand", "price")
    return with_price(days, coef, scaled_price, rule=rule).select("t", *AGGREGATE_COLUMNS, "price")


def _with_step(feed: DataFrame) -> DataFrame:
    return feed.withColumn("step", (F.lit(RUNNING_RULE["alpha"]) * F.col("Occupancy") / safe_capacity("Capacity")).cast("double"))


def start_daily_price(spark: SparkSession, source: str | DataFrame, root: str,
                      keys: Sequence[str] = (), coef: DemandCoefficients = DEFAULT_COEFFICIENTS,
                      trigger: dict | None = None, rule: PriceRule | None = None,
                      in_time_order: bool = False) -> StreamingQuery:
    """Live Model 2: each day's price emitted once, when event time passes the
    day's end (see ``daily_prices``). ``source`` is a folder or pattern of feed
    files, or a stream with the feed's columns."""
    prices = daily_prices(_stream(spark, source, FEATURES), tuple(keys), coef, rule, in_time_order)
    return _start(prices, root, "lot_daily_price" if keys else "daily_price", trigger)


def start_late_rows(spark: SparkSession, source: str, root: str, trigger: dict | None = None) -> StreamingQuery:
    """The readings that the daily price ignores, as their day had closed."""
    return _start(late_readings(_stream(spark, source, FEATURES)), root, "late_rows", trigger)


def start_sliding_occupancy(spark: SparkSession, source: str, root: str,
                            size_minutes: int = 60, slide_minutes: int = 15,
                            trigger: dict | None = None) -> StreamingQuery:
    """Per-lot occupancy over sliding windows, emitted once each window closes.

    A reading counts in those of its windows that are still open when it
    arrives; it is late only when all of them have closed."""
    feed = _stream(spark, source, ["Occupancy", "Capacity"]).withColumns({
        "one": F.lit(1).cast("long"), "ratio": occupancy_ratio("Occupancy", "Capacity").cast("double")})
    windows = closed_windows(feed, size_minutes * 60, slide_minutes * 60, ["lot_id"], {
        "readings": ("one", "sum"), "ratio_sum": ("ratio", "sum"), "max_occupancy": ("Occupancy", "max")})
    return _start(windows.select(
        "lot_id", from_epoch_seconds(F.col("end") - size_minutes * 60).alias("window_start"),
        from_epoch_seconds("end").alias("window_end"), "readings",
        (F.col("ratio_sum") / F.col("readings")).alias("mean_ratio"), "max_occupancy"), root, "sliding_occupancy", trigger)


def start_running_price(spark: SparkSession, source: str, root: str, delay_minutes: int = 10,
                        trigger: dict | None = None) -> StreamingQuery:
    """Live Model 1: each lot's running price, pricing readings in event-time
    order once the watermark (latest event time minus ``delay_minutes``) has
    passed them."""
    prices = running_prices(_with_step(_stream(spark, source)), delay_minutes * 60)
    return _start(prices, root, "running_price", trigger)


def start_combined_prices(spark: SparkSession, source: str, root: str, delay_minutes: int = 10,
                          trigger: dict | None = None) -> StreamingQuery:
    """Both models on one feed, in one query with one sink: ``model`` is 'running'
    for a reading's price and 'daily' for a closed day's."""
    feed = read_feed_stream(spark, source)
    running = running_prices(_with_step(_stream(spark, feed)), delay_minutes * 60).select(
        F.lit("running").alias("model"), "lot_id", "reading_id", F.col("ts").alias("t"), "price")
    daily = daily_prices(_stream(spark, feed, FEATURES)).select(
        F.lit("daily").alias("model"), F.lit(None).cast("string").alias("lot_id"),
        F.lit(None).cast("long").alias("reading_id"), "t", "price")
    return _start(running.unionByName(daily), root, "combined_prices", trigger)


def start_lot_status(spark: SparkSession, source: str, root: str,
                     trigger: dict | None = None) -> StreamingQuery:
    """Live board of each lot's most recent reading by event time, in the table
    ``root/board``, where every micro-batch replaces the rows of changed lots."""
    changes = lot_status(_stream(spark, source), ["Occupancy", "Capacity", "QueueLength"])

    def update(rows: DataFrame, _: int) -> None:
        # Kept while the merge reads them several times; else the state would be worked through each time.
        rows = rows.withColumn("part", F.pmod(F.xxhash64("lot_id"), F.lit(16))).persist()
        if not rows.isEmpty():
            upsert_partitions(rows, f"{root}/board", ["lot_id"], "part")
        rows.unpersist()

    return _start(changes, root, "status", trigger, update)
