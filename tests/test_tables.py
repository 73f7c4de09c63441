import os
import tempfile
from datetime import date

from lotprice.operators.tables import upsert_partitions
from lotprice.plans.incremental import apply_reading_batch

from test_model2 import GOLDEN

SCHEMA = "lot_id string, price_date date, price double, source string"


def test_upsert_replaces_matched_keys_and_is_idempotent(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "prices")
    initial = spark.createDataFrame([("A", date(2025, 3, 3), 10.0, "app"),
                                     ("B", date(2025, 3, 3), 11.0, "api"),
                                     ("A", date(2025, 3, 4), 12.0, "app")], SCHEMA)
    updates = spark.createDataFrame([("A", date(2025, 3, 3), 10.5, "model"),
                                     ("C", date(2025, 3, 3), 9.5, "model")], SCHEMA)
    first = sorted(upsert_partitions(updates, path, ["lot_id", "price_date"], "price_date",
                                     initial=initial)
                   .select("lot_id", "price_date", "price", "source").collect())
    again = sorted(upsert_partitions(updates, path, ["lot_id", "price_date"], "price_date")
                   .select("lot_id", "price_date", "price", "source").collect())
    assert first == again
    assert [(r.lot_id, r.price_date.day, r.price, r.source) for r in again] == [
        ("A", 3, 10.5, "model"), ("A", 4, 12.0, "app"), ("B", 3, 11.0, "api"),
        ("C", 3, 9.5, "model")]


def test_incremental_batches_equal_full_recompute(spark, raw):
    store = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "store")
    rows = GOLDEN + [GOLDEN[0]]
    batches = [[rows[i] for i in range(len(rows)) if i % 3 == k] for k in range(3)]
    for k, batch in enumerate(batches):
        result = apply_reading_batch(raw(batch), k, store)
    before = sorted((r.lot_id, r.t.day, r.readings, round(r.price, 9), r.batches_touched)
                    for r in result.collect())
    # Re-applying a batch changes nothing.
    again = apply_reading_batch(raw(batches[1]), 1, store)
    got = sorted((r.lot_id, r.t.day, r.readings, round(r.price, 9), r.batches_touched)
                 for r in again.collect())
    assert got == before
    assert [(g[0], g[1], g[2], g[3]) for g in got] == [
        ("A", 5, 2, 10.34), ("A", 6, 1, 10.345), ("B", 5, 2, 10.1025), ("B", 6, 1, 10.62),
        ("C", 8, 1, 20.0)]


def test_capacity_history_merge_handles_late_reading(spark, raw):
    from lotprice.plans.quality import merge_capacity_history
    path = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "history")
    # Made-up readings: lot A re-striped from 100 to 120; lot B never changes.
    first = [(1, "A", 100, 5, "car", "low", 0, 0, "04-03-2025", "08:00:00"),
             (2, "A", 120, 5, "car", "low", 0, 0, "04-03-2025", "10:00:00"),
             (3, "B", 50, 5, "car", "low", 0, 0, "04-03-2025", "08:00:00")]
    merge_capacity_history(raw(first), raw(first), path).collect()
    # A late reading of A at 09:00 still reporting 120 moves the change earlier.
    late = [(4, "A", 120, 5, "car", "low", 0, 0, "04-03-2025", "09:00:00")]
    out = merge_capacity_history(raw(first + late), raw(late), path)
    got = sorted((r.lot_id, r.version, r.capacity, r.valid_from.hour, r.readings,
                  r.valid_to.hour if r.valid_to else None) for r in out.collect())
    assert got == [("A", 1, 100, 8, 1, 9), ("A", 2, 120, 9, 2, None), ("B", 1, 50, 8, 1, None)]


def test_capacity_history_merge_does_not_gather_lots(spark, raw, monkeypatch):
    from lotprice.plans import quality
    plans, frame = [], quality.capacity_history_frame

    def noted(readings):
        plans.append(readings._jdf.queryExecution().executedPlan().toString())
        return frame(readings)

    monkeypatch.setattr(quality, "capacity_history_frame", noted)
    rows = raw([(k, "A", 100, 5, "car", "low", 0, 0, "04-03-2024", f"08:{k:02d}:00") for k in range(9)])
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        merged = quality.merge_capacity_history(rows, rows, os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "history"))
        assert [r.readings for r in merged.collect()] == [9]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert "BroadcastHashJoin" in plans[0] and "hashpartitioning" not in plans[0]
