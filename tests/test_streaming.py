import os
import random
import tempfile
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lotprice.sources.handoff import read_features_stream, write_features
from lotprice.streaming import jobs
from lotprice.streaming.feed import FEED_SCHEMA, arrange_feed

T0 = datetime(2024, 3, 4, 12, 0, tzinfo=timezone.utc)


def feed_row(rid, ts, minutes, occ=10, lot="A", cap=100, queue=1, traffic=1, special=0,
             weight=1.0, seconds=0):
    return (rid, lot, ts, occ, cap, queue, traffic, special, weight,
            T0 + timedelta(minutes=minutes, seconds=seconds))


# Made-up feed. Event times cross three days; some readings arrive after
# their day closed, one reading is delivered twice, one has no features.
FEED = [
    feed_row(1, "2024-03-04 08:00:00", 0, occ=1),
    feed_row(2, "2024-03-05 00:00:00", 1, occ=10),
    feed_row(3, "2024-03-04 09:00:00", 2, occ=100),     # late: day closed by row 2
    feed_row(4, "2024-03-04 10:00:00", 3, occ=1000),    # late
    feed_row(5, "2024-03-05 07:00:00", 3, occ=7, lot="B"),
    feed_row(6, "2024-03-07 10:00:00", 4, occ=10000),
    feed_row(5, "2024-03-05 07:00:00", 5, occ=7, lot="B"),  # redelivery
    feed_row(7, "2024-03-06 23:00:00", 6, occ=3),       # late: max is already 03-07
    feed_row(8, "2024-03-07 11:00:00", 7, occ=None),     # rejected, no occupancy
    feed_row(9, "2024-03-07 12:00:00", 7, occ=12),
    # Two deliveries in one micro-batch, the later one stored first.
    feed_row(10, "2024-03-07 09:00:00", 6, occ=4, lot="C", seconds=40),
    feed_row(10, "2024-03-07 09:00:00", 6, occ=4, lot="C", seconds=20),
]


def in_arrival_order(df, folder, files):
    """Write the feed in order of arrival, cut into files of equal row counts, so
    that readings of one moment fall into different files."""
    rows = df.orderBy("received_at", "reading_id").collect()
    for k in range(files):
        part = rows[len(rows) * k // files: len(rows) * (k + 1) // files]
        df.sparkSession.createDataFrame(part, df.schema).coalesce(1).write.mode("append").parquet(folder)
    return folder


def end_of(df, folder):
    """Add the row that ends a feed."""
    last = df.agg(F.max("received_at")).first()[0]
    empty = [None] * (len(df.columns) - 1)
    df.sparkSession.createDataFrame([(*empty, last + timedelta(milliseconds=2))], df.schema).coalesce(1).write.mode(
        "append").parquet(folder)


@pytest.fixture()
def feed_dir(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    df = spark.createDataFrame(FEED, FEED_SCHEMA)
    return root, in_arrival_order(df, os.path.join(root, "feed"), files=4)


def test_daily_price_stream(spark, feed_dir):
    root, source = feed_dir
    jobs.start_daily_price(spark, source, root).awaitTermination()
    out = spark.read.parquet(f"{root}/sink/daily_price").orderBy("t").collect()
    # Day 03-04 holds only reading 1; 03-05 holds readings 2 and 5 (once).
    assert [(r.t, r.queue_count, r.occ_max, r.occ_min) for r in out] == [
        (datetime(2024, 3, 5), 1, 1, 1), (datetime(2024, 3, 6), 2, 10, 7)]
    jobs.start_late_rows(spark, source, root).awaitTermination()
    late = {r.reading_id: r.lateness_seconds for r in spark.read.parquet(f"{root}/sink/late_rows").collect()}
    assert late == {3: 15 * 3600, 4: 14 * 3600, 7: 11 * 3600}
    # A restart from the checkpoint reads nothing new and writes nothing twice.
    jobs.start_daily_price(spark, source, root).awaitTermination()
    again = spark.read.parquet(f"{root}/sink/daily_price").orderBy("t").collect()
    assert again == out


def test_dedup_keeps_first_delivery(spark, feed_dir):
    root, source = feed_dir
    jobs.start_dedup(spark, source, root).awaitTermination()
    rows = (spark.read.parquet(f"{root}/sink/dedup")
            .withColumn("us", F.unix_micros("received_at")).collect())
    assert sorted(r.reading_id for r in rows) == [1, 2, 3, 4, 5, 6, 7, 8, 9, 10]
    five = [r for r in rows if r.reading_id == 5][0]
    assert five.us == int((T0 + timedelta(minutes=3)).timestamp() * 1_000_000)
    ten = [r for r in rows if r.reading_id == 10][0]
    assert ten.us == int((T0 + timedelta(minutes=6, seconds=20)).timestamp() * 1_000_000)


def test_running_price_stream_waits_for_watermark(spark, feed_dir):
    root, source = feed_dir
    end_of(spark.createDataFrame(FEED, FEED_SCHEMA), source)
    jobs.start_running_price(spark, source, root).awaitTermination()
    got = {r.reading_id: r.price for r in spark.read.parquet(f"{root}/sink/running_price").collect()}
    # Rows 3, 4, 7 and 10 are more than 10 minutes behind the event time already
    # seen; row 9 is still within the delay of the latest event time, and
    # row 8 (no occupancy) is priced at the floor.
    assert set(got) == {1, 2, 5, 6, 8}
    assert got[1] == pytest.approx(10.02) and got[2] == pytest.approx(10.22)
    assert got[6] == pytest.approx(50.0) and got[5] == pytest.approx(10.14)
    assert got[8] == pytest.approx(5.0)


def test_status_board(spark, feed_dir):
    root, source = feed_dir
    jobs.start_lot_status(spark, source, root).awaitTermination()
    board = {r.lot_id: r for r in spark.read.parquet(f"{root}/board").collect()}
    assert board["A"].reading_id == 9 and board["A"].readings == 8
    assert board["B"].reading_id == 5 and board["B"].readings == 1


def test_raw_archive_keeps_every_row(spark, feed_dir):
    root, source = feed_dir
    jobs.start_raw_archive(spark, source, root).awaitTermination()
    rows = spark.read.parquet(f"{root}/sink/raw_archive")
    assert rows.count() == len(FEED)
    assert rows.where(F.col("event_day").isNull()).count() == 0


# A made-up feed of three lots: event times mostly rise, some readings come late,
# several share a second or a moment of arrival, and some are delivered twice.
def random_feed(seed, n=400):
    choose = random.Random(seed)
    rows, clock = [], 0
    for k in range(n):
        clock += choose.choice([0, 0, 300, 1200, 2400])
        behind = choose.choice([0, 0, 0, 600, 601, 90_000])
        ts = datetime(2024, 3, 4) + timedelta(seconds=max(clock - behind, 0))
        rows.append(feed_row(k, ts.strftime("%Y-%m-%d %H:%M:%S"), k // 5, occ=choose.choice([None, 5, 40, 90, -30]),
                             lot=choose.choice("AAB"), weight=choose.choice([1.0, 0.3, None])))
        if choose.random() < 0.1:
            old = choose.choice(rows)
            rows.append((*old[:-1], rows[-1][-1]))
    return list(dict.fromkeys(rows))


def brute_force(rows, delay=600):
    """Prices of both models by going through the feed reading by reading."""
    def seconds(row):
        return int((datetime.strptime(row[2], "%Y-%m-%d %H:%M:%S") - datetime(1970, 1, 1)).total_seconds())

    rows = sorted(rows, key=lambda r: r[-1])
    first = {}
    for row in rows:
        first.setdefault(row[0], row)
    complete = [r for r in rows if None not in r[3:9]]

    def before(row, among):
        return max((seconds(r) for r in among if r[-1] < row[-1]), default=-1)

    late, days = set(), {}
    for row in first.values():
        if None not in row[3:9]:
            end = (seconds(row) // 86400 + 1) * 86400
            if end <= before(row, complete):
                late.add(row[0])
            else:
                days.setdefault(end, []).append(row)
    latest = max(map(seconds, complete))
    daily = {end: (len(own), sum(r[5] for r in own)) for end, own in days.items() if end <= latest}

    kept = [r for r in first.values() if seconds(r) >= before(r, rows) - delay]
    prices, last = {}, {}
    for row in sorted(kept, key=lambda r: (seconds(r), r[0])):
        if seconds(row) <= max(map(seconds, rows)) - delay:
            occupancy, price = row[3], last.get(row[1], 10.0)
            last[row[1]] = prices[row[0]] = 5.0 if occupancy is None else min(max(price + 2 * occupancy / 100, 5.0), 50.0)
    return late, daily, prices


@pytest.mark.parametrize("seed, files", [(1, 1), (2, 9)])
def test_live_prices_equal_a_walk_through_the_feed(spark, seed, files):
    rows = random_feed(seed)
    late, daily, prices = brute_force(rows)
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    df = spark.createDataFrame(rows, FEED_SCHEMA)
    source = in_arrival_order(df, f"{root}/feed", files)
    # The first run stops before the end of the feed; the second one goes on from there.
    jobs.start_combined_prices(spark, source, root).awaitTermination()
    end_of(df, source)
    query = jobs.start_combined_prices(spark, source, root)
    query.awaitTermination()
    found = spark.read.parquet(f"{root}/sink/combined_prices").collect()
    running = [r for r in found if r.model == "running"]
    assert len(running) == len(prices) and {r.reading_id: r.price for r in running} == pytest.approx(prices)
    ends = sorted(int((r.t - datetime(1970, 1, 1)).total_seconds()) for r in found if r.model == "daily")
    assert ends == sorted(daily)
    jobs.start_late_rows(spark, source, root).awaitTermination()
    assert sorted(r.reading_id for r in spark.read.parquet(f"{root}/sink/late_rows").collect()) == sorted(late)


def test_closed_days_leave_no_state(spark):
    rows = [feed_row(k, f"2024-03-{4 + k // 20:02d} {k % 20:02d}:00:00", k) for k in range(240)]
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    source = in_arrival_order(spark.createDataFrame(rows, FEED_SCHEMA), f"{root}/feed", 12)
    query = jobs.start_daily_price(spark, source, root)
    query.awaitTermination()
    kept = [sum(s.numRowsTotal for s in p.stateOperators) for p in query.recentProgress if p.stateOperators]
    assert len(kept) >= 12 and max(kept[6:]) <= max(kept[:6])
    assert spark.read.parquet(f"{root}/sink/daily_price").count() == 11


def test_hand_off_files_taken_one_by_one_give_all_days(spark):
    rows = [r[:-1] for r in random_feed(4) if None not in r[3:9]]
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    features = spark.createDataFrame(rows, StructType(FEED_SCHEMA[:-1])).repartition(5)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)  # else so few rows go to one file
    write_features(features, f"{root}/features")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", True)
    stream = read_features_stream(spark, f"{root}/features", files_per_trigger=1)
    query = jobs.start_daily_price(spark, stream, root, in_time_order=True)
    query.awaitTermination()
    assert sum(p.numInputRows > 0 for p in query.recentProgress) > 1
    found = {r.t: r.queue_count for r in spark.read.parquet(f"{root}/sink/daily_price").collect()}
    days = features.distinct().groupBy(F.to_date("Timestamp").alias("day")).count().orderBy("day").collect()
    assert found == {datetime.combine(r.day, datetime.min.time()) + timedelta(days=1): r["count"] for r in days[:-1]}


def test_arranged_feed_is_taken_in_order_of_arrival(spark):
    df = spark.createDataFrame(random_feed(3), FEED_SCHEMA).repartition(7)
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/feed"
    arrange_feed(df, folder, rows_per_file=60)
    files = sorted((f for f in os.scandir(folder) if f.name.endswith(".parquet")), key=lambda f: f.stat().st_mtime)
    spans = [spark.read.parquet(f.path).agg(F.min("received_at"), F.max("received_at"), F.count("reading_id")).first() for f in files]
    spans = [s for s in spans if s[0]]
    assert len(files) > 5 and spans[-1][2] == 0 and sum(s[2] for s in spans) == df.count()
    assert all(a[1] < b[0] for a, b in zip(spans, spans[1:]))


def test_congestion_sessions_do_not_depend_on_the_order_of_files(spark, tmp_path):
    from lotprice.plans.live import stream_congestion_sessions
    folder = str(tmp_path / "feature_stream.parquet")
    for day in (9, 3, 5):  # the latest readings come in the first file
        row = (day, "a", f"2025-03-0{day} 08:00:00", 95, 100, 1, 1, 0, 1.0)
        (spark.createDataFrame([row], ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in FEED_SCHEMA.fields[:-1]))
         .withColumn("received_at", F.to_timestamp("Timestamp")).coalesce(1).write.mode("append").parquet(folder))
    starts = {r.session_start.day for r in stream_congestion_sessions(spark, str(tmp_path)).collect()}
    assert {3, 5} <= starts


def test_keyed_steps_carry_only_the_columns_they_use(spark):
    from lotprice.streaming.keyed import sharded
    feed = spark.createDataFrame([], FEED_SCHEMA).withColumn("ts", F.to_timestamp_ntz("Timestamp"))
    assert set(sharded(feed, "reading_id", 1, columns=["lot_id"]).columns) == {
        "reading_id", "lot_id", "received_at", "event", "at", "last", "tick", "shard"}


def test_status_board_works_through_a_batch_once(spark, sf_dir, monkeypatch):
    from lotprice.plans.live import stream_lot_status
    kept, merge = [], jobs.upsert_partitions

    def noted(rows, *args):
        kept.append(rows.storageLevel.useDisk)
        return merge(rows, *args)

    monkeypatch.setattr(jobs, "upsert_partitions", noted)
    assert stream_lot_status(spark, sf_dir).count()
    assert kept and all(kept)


def test_ticks_of_a_batch_reach_each_shard_in_one_row(spark):
    from lotprice.streaming.keyed import sharded
    feed = spark.range(0, 5000, 1, 1).selectExpr(
        "id AS reading_id", "CAST(timestamp_seconds(id) AS timestamp_ntz) AS ts", "timestamp_seconds(id) AS received_at")
    assert sharded(feed, "reading_id", 1, shards=4).count() == 5000 + 4


def test_state_has_no_more_tasks_than_shards(spark, feed_dir):
    from lotprice.streaming.keyed import SHARDS
    root, source = feed_dir
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", 3 * SHARDS)
    try:
        query = jobs.start_late_rows(spark, source, root)
        assert spark.conf.get("spark.sql.shuffle.partitions") == str(3 * SHARDS)
        query.awaitTermination()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert {s.numShufflePartitions for p in query.recentProgress for s in p.stateOperators} == {SHARDS}


def test_readings_of_a_batch_travel_packed(spark):
    from lotprice.streaming.keyed import _LateReadings, sharded
    feed = spark.range(0, 5000, 1, 1).selectExpr(
        "id AS reading_id", "CAST(timestamp_seconds(id) AS timestamp_ntz) AS ts", "timestamp_seconds(id) AS received_at")
    rows = sharded(feed, "reading_id", 1, shards=4, packed=True).toPandas()
    assert sorted(rows["shard"]) == [0, 1, 2, 3]
    shard = _LateReadings()
    shard.clock = type("Clock", (), {"exists": lambda _: False, "update": lambda *_: None})()
    found = [shard.read(iter([part]))[0] for _, part in rows.groupby("shard")]
    assert sorted(i for part in found for i in part["reading_id"]) == list(range(5000))
    assert all((part["before"][part["event"] > 0] == part["event"][part["event"] > 0] - 1).all() for part in found)


def test_last_prices_of_all_lots_are_few_entries_of_state(spark):
    from lotprice.streaming.keyed import SHARDS
    rows = [feed_row(k, f"2024-03-04 {k // 60:02d}:{k % 60:02d}:00", k, lot=f"lot {k}") for k in range(600)]
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    source = in_arrival_order(spark.createDataFrame(rows, FEED_SCHEMA), f"{root}/feed", 1)
    query = jobs.start_running_price(spark, source, root)
    query.awaitTermination()
    assert spark.read.parquet(f"{root}/sink/running_price").count() > 500
    assert max(s.numRowsTotal for p in query.recentProgress for s in p.stateOperators) <= 3 * SHARDS
