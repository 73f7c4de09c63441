"""Data-quality and sensor-health jobs over the raw readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from lotprice.functions.times import epoch_seconds
from lotprice.operators.readings import (
    distinct_readings,
    encoded,
    prepared,
    rows_per_day,
    selected,
    unpriceable_flag,
)
from lotprice.operators.sequence import (
    DEFAULT_TARGET_ROWS,
    MAX_BROADCAST_KEYS,
    checked_broadcast,
    chunked_distinct,
    previous_values,
    runs,
)
from lotprice.operators.tables import upsert_partitions
from lotprice.plans.common import dataset_tag, lots, raw_readings
from lotprice.session import output_path

ORDER = ["ts", "reading_id"]


def overfull_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per lot, readings with more vehicles than bays or a negative count."""
    r = prepared(raw_readings(spark, data_dir), require=["lot_id", "Occupancy", "Capacity"],
                 columns=["lot_id", "Occupancy", "Capacity"])
    over = (F.col("Capacity") > 0) & (F.col("Occupancy") > F.col("Capacity"))
    neg = F.col("Occupancy") < 0
    return (r.groupBy("lot_id")
            .agg(F.count(F.lit(1)).alias("readings"),
                 F.count(F.when(over, 1)).alias("overfull"),
                 F.count(F.when(neg, 1)).alias("negative"),
                 F.max(F.when(over, F.col("Occupancy") - F.col("Capacity"))).alias("max_excess"))
            .where((F.col("overfull") > 0) | (F.col("negative") > 0)))


def capacity_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lots whose readings report a capacity other than the register's.

    Readings are first reduced to one row per (lot, reported capacity), so the
    join with the register moves a few rows per lot, whatever the skew."""
    r = prepared(raw_readings(spark, data_dir), require=["Capacity"],
                 columns=["SystemCodeNumber", "Capacity"])
    reported = r.groupBy("SystemCodeNumber", "Capacity").agg(F.count(F.lit(1)).alias("n"))
    register = lots(spark, data_dir).select("SystemCodeNumber",
                                            F.col("Capacity").alias("register_capacity"))
    joined = reported.join(register, "SystemCodeNumber")
    differs = F.col("register_capacity").isNull() | (F.col("Capacity") != F.col("register_capacity"))
    return (joined.groupBy(F.col("SystemCodeNumber").alias("lot_id"), "register_capacity")
            .agg(F.array_sort(F.collect_set("Capacity")).alias("reported"),
                 F.sum(F.when(differs, F.col("n")).otherwise(0)).cast("bigint").alias("mismatched"),
                 F.sum("n").cast("bigint").alias("readings"))
            .where(F.col("register_capacity").isNull() | (F.col("mismatched") > 0))
            .select("lot_id", "register_capacity", "reported", "mismatched", "readings"))


def orphan_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reading lot codes that match no registered lot, with the registered code
    they most likely mean (same code after trimming and upper-casing)."""
    r = prepared(raw_readings(spark, data_dir), columns=["SystemCodeNumber"])
    codes = r.groupBy("SystemCodeNumber").agg(F.count(F.lit(1)).alias("readings"))
    register = lots(spark, data_dir).select("SystemCodeNumber")
    orphans = codes.join(register, "SystemCodeNumber", "left_anti")
    canon = F.upper(F.regexp_replace(F.col("SystemCodeNumber"), r"^\s+|\s+$", ""))
    candidates = (register.select(canon.alias("_canon"), F.col("SystemCodeNumber").alias("_code"))
                  .groupBy("_canon").agg(F.min("_code").alias("matched_code")))
    return (orphans.withColumn("_canon", canon)
            .join(candidates, "_canon", "left")
            .select(F.col("SystemCodeNumber").alias("raw_code"), "readings", "matched_code"))


def _sequenced(spark: SparkSession, data_dir: str, require: list[str], columns: list[str],
               target_rows: int) -> DataFrame:
    raw = raw_readings(spark, data_dir)
    return chunked_distinct(selected(raw, require, columns), "lot_id", "ts", target_rows, days=rows_per_day(raw))


def sensor_gaps(spark: SparkSession, data_dir: str, gap_seconds: int = 7200,
                target_rows: int = DEFAULT_TARGET_ROWS) -> DataFrame:
    """Consecutive readings of a lot on the same day more than two hours apart."""
    seq = _sequenced(spark, data_dir, ["lot_id"], [], target_rows)
    prev = previous_values(seq, "lot_id", ORDER, ["ts"])
    gap = epoch_seconds("ts") - epoch_seconds("prev_ts")
    return (prev.where(F.col("prev_ts").isNotNull()
                       & (F.to_date("prev_ts") == F.to_date("ts")) & (gap > gap_seconds))
            .select("lot_id", F.col("prev_ts").alias("gap_start"), F.col("ts").alias("gap_end"),
                    gap.cast("bigint").alias("gap_seconds")))


def stuck_sensors(spark: SparkSession, data_dir: str, min_run: int = 6,
                  target_rows: int = DEFAULT_TARGET_ROWS) -> DataFrame:
    """Runs of six or more consecutive readings repeating one occupancy."""
    seq = _sequenced(spark, data_dir, ["lot_id"], ["Occupancy"], target_rows)
    numbered = runs(seq, "lot_id", ORDER, "Occupancy", breaks_on_null=True)
    first = F.min(F.struct("ts", "reading_id"))
    return (numbered.where(F.col("Occupancy").isNotNull())
            .groupBy("lot_id", "run")
            .agg(first.alias("_first"), F.max("ts").alias("run_end"),
                 F.count(F.lit(1)).alias("readings"), F.first("Occupancy").alias("occupancy"))
            .where(F.col("readings") >= min_run)
            .select("lot_id", F.col("_first.reading_id").alias("first_reading_id"),
                    F.col("_first.ts").alias("run_start"), "run_end", "readings", "occupancy"))


def congestion_episodes(spark: SparkSession, data_dir: str, threshold: float = 0.9,
                        target_rows: int = DEFAULT_TARGET_ROWS) -> DataFrame:
    """Maximal runs of consecutive readings at 90% occupancy or more."""
    seq = _sequenced(spark, data_dir, ["lot_id", "Occupancy", "Capacity"],
                     ["ratio", "QueueLength"], target_rows)
    seq = seq.withColumn("congested", F.col("ratio") >= threshold)
    numbered = runs(seq, "lot_id", ORDER, "congested", breaks_on_null=False)
    first = F.min(F.struct("ts", "reading_id"))
    return (numbered.where("congested")
            .groupBy("lot_id", "run")
            .agg(first.alias("_first"), F.max("ts").alias("end_ts"),
                 F.count(F.lit(1)).alias("readings"), F.max("ratio").alias("peak_ratio"),
                 F.max("QueueLength").alias("max_queue"))
            .select("lot_id", F.col("_first.reading_id").alias("first_reading_id"),
                    F.col("_first.ts").alias("start_ts"), "end_ts", "readings", "peak_ratio",
                    "max_queue"))


def capacity_history_frame(raw: DataFrame, target_rows: int = DEFAULT_TARGET_ROWS) -> DataFrame:
    r = selected(raw, ["lot_id", "Capacity"], ["Capacity"])
    seq = chunked_distinct(r, "lot_id", "ts", target_rows, days=rows_per_day(raw))
    numbered = runs(seq, "lot_id", ORDER, "Capacity", breaks_on_null=True)
    periods = (numbered.groupBy("lot_id", "run")
               .agg(F.first("Capacity").alias("capacity"), F.min("ts").alias("valid_from"),
                    F.max("ts").alias("last_seen"), F.count(F.lit(1)).alias("readings")))
    # One row per run: the window below runs over a lot's capacity periods.
    nxt = F.lead("valid_from").over(Window.partitionBy("lot_id").orderBy("run"))
    return periods.select("lot_id", F.col("run").alias("version"), "capacity", "valid_from",
                          "last_seen", nxt.alias("valid_to"), "readings")


HISTORY_BUCKETS = 16


def merge_capacity_history(all_readings: DataFrame, new_readings: DataFrame,
                           path: str) -> DataFrame:
    """Merge new readings into the capacity history stored at ``path``.

    Only lots that appear in ``new_readings`` are recomputed (from
    ``all_readings``, which includes the new ones, so a late reading that
    splits a period is handled); their rows replace the stored ones, and the
    table's other lots are left as they are. The table is partitioned by a
    hash bucket of the lot, so a merge rewrites only the buckets it touches.
    """
    touched = new_readings.where(F.col("SystemCodeNumber").isNotNull()).select("SystemCodeNumber").distinct()
    # The codes go to the readings: a shuffle by lot would put a busy lot into one task.
    scope = all_readings.join(checked_broadcast(touched, MAX_BROADCAST_KEYS), "SystemCodeNumber", "left_semi")
    history = capacity_history_frame(scope).withColumn(
        "lot_bucket", F.pmod(F.xxhash64("lot_id"), F.lit(HISTORY_BUCKETS)))
    stored = upsert_partitions(history, path, ["lot_id"], "lot_bucket")
    return stored.select("lot_id", "version", "capacity", "valid_from", "last_seen",
                         "valid_to", "readings")


def capacity_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Periods during which each lot's sensors reported one capacity, merged
    into the stored history table (the whole table is the new delivery here)."""
    raw = raw_readings(spark, data_dir)
    path = output_path(spark, "capacity_history", dataset_tag(data_dir))
    return merge_capacity_history(raw, raw, path)


def lot_activity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per lot: first and last reading, readings, active days and how many
    readings cannot be priced."""
    r = encoded(raw_readings(spark, data_dir)).where(F.col("lot_id").isNotNull())
    r = distinct_readings(r.select("reading_id", "lot_id", "ts",
                                   unpriceable_flag().alias("_bad")))
    return (r.groupBy("lot_id")
            .agg(F.count(F.lit(1)).alias("readings"), F.min("ts").alias("first_ts"),
                 F.max("ts").alias("last_ts"),
                 F.count_distinct(F.to_date("ts")).alias("active_days"),
                 F.count(F.when(F.col("_bad"), 1)).alias("unpriceable")))


def latest_lot_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each lot's most recent reading by event time (ties: larger id). Repeated
    readings cannot change it, and those without a time come last."""
    r = selected(raw_readings(spark, data_dir), ["lot_id"], ["Occupancy", "Capacity", "QueueLength"])
    latest = F.max_by(F.struct("reading_id", "ts", "Occupancy", "Capacity", "QueueLength"),
                      F.struct("ts", "reading_id"))
    return (r.groupBy("lot_id").agg(latest.alias("s"))
            .where(F.col("s.ts").isNotNull())
            .select("lot_id", "s.reading_id", "s.ts", "s.Occupancy", "s.Capacity",
                    "s.QueueLength"))


def special_day_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per calendar day, how consistently readings flag it as a special day."""
    r = prepared(raw_readings(spark, data_dir), require=["ts"], columns=["ts", "IsSpecialDay"])
    agg = (r.groupBy(F.to_date("ts").alias("day"))
           .agg(F.count(F.lit(1)).alias("readings"),
                F.count(F.when(F.col("IsSpecialDay") == 1, 1)).alias("flagged"),
                F.count(F.when(F.col("IsSpecialDay") == 0, 1)).alias("unflagged")))
    return agg.select(
        "day", "readings", "flagged", "unflagged",
        (F.col("readings") - F.col("flagged") - F.col("unflagged")).alias("other"),
        F.when(F.col("flagged") > F.col("unflagged"), F.lit(1).cast("bigint"))
        .when(F.col("flagged") < F.col("unflagged"), F.lit(0).cast("bigint")).alias("majority"),
        F.least("flagged", "unflagged").alias("disagreeing"))
