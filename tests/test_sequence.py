import random

from pyspark.sql import functions as F

from lotprice.operators.sequence import chunked_distinct, previous_values, runs, with_chunks


def frame(spark, rows):
    return (spark.createDataFrame(rows, "lot_id string, t string, reading_id bigint, v bigint")
            .withColumn("ts", F.to_timestamp_ntz("t")).drop("t"))


def make_rows(seed, n=400):
    rng = random.Random(seed)
    rows = []
    for rid in range(n):
        lot = rng.choice(["hot"] * 4 + ["q"])
        t = f"2024-03-{rng.randint(1, 6):02d} {rng.randint(0, 23):02d}:{rng.choice([0, 30]):02d}:00"
        rows.append((lot, t, rid, rng.choice([1, 1, 2, None])))
    # A repeated delivery of one reading: the copy must be ignored.
    rows.append(rows[0])
    return rows


def test_previous_values_across_chunks(spark):
    rows = make_rows(1)
    seq = chunked_distinct(frame(spark, rows), target_rows=5)
    got = {r.reading_id: r.prev_reading_id for r in
           previous_values(seq, "lot_id", ["ts", "reading_id"], ["reading_id"]).collect()}
    expected, last = {}, {}
    for lot, t, rid, _v in sorted(set(rows), key=lambda r: (r[0], r[1], r[2])):
        expected[rid] = last.get(lot)
        last[lot] = rid
    assert got == expected


def test_runs_across_chunks(spark):
    rows = make_rows(2)
    seq = chunked_distinct(frame(spark, rows), target_rows=3)
    got = {r.reading_id: r.run for r in runs(seq, "lot_id", ["ts", "reading_id"], "v").collect()}
    expected, state = {}, {}
    for lot, t, rid, v in sorted(set(rows), key=lambda r: (r[0], r[1], r[2])):
        prev, run = state.get(lot, (None, 0))
        run = run if (v is not None and prev is not None and v == prev) else run + 1
        state[lot] = (v, run)
        expected[rid] = run
    assert got == expected


def test_one_far_off_date_keeps_a_busy_lot_split(spark):
    busy = [("hot", f"2024-03-01 {s // 3600:02d}:{s // 60 % 60:02d}:{s % 60:02d}", s, 1) for s in range(0, 86400, 20)]
    rows = frame(spark, busy + [("hot", "1970-01-01 00:00:00", -1, 1)])
    largest = with_chunks(rows, target_rows=500).groupBy("chunk").count().agg(F.max("count")).first()[0]
    assert largest <= 500


def test_quiet_lots_have_a_single_chunk(spark):
    rows = spark.range(1200).selectExpr(
        "id AS reading_id", "IF(id < 1000, 'busy', 'quiet') AS lot_id",
        "CAST(timestamp_seconds(1740000000 + id * 600) AS timestamp_ntz) AS ts")
    chunks = with_chunks(rows, target_rows=50, split="split").groupBy("lot_id", "split").agg(F.count_distinct("chunk").alias("n"))
    found = {r.lot_id: (r.split, r.n) for r in chunks.collect()}
    assert found["busy"][0] and found["busy"][1] > 1
    assert with_chunks(rows, split="split").where("split").isEmpty()


def test_times_of_quiet_lots_are_not_read_to_split_busy_ones(spark):
    rows = spark.range(1200).selectExpr(
        "id AS reading_id", "IF(id < 1000, 'busy', 'quiet') AS lot_id",
        "IF(id < 1000, CAST(timestamp_seconds(1740000000 + id * 600) AS timestamp_ntz), "
        "CAST(raise_error('read') AS timestamp_ntz)) AS ts")
    chunks = with_chunks(rows, target_rows=500)
    assert chunks.where("lot_id = 'busy'").select("chunk").distinct().count() > 1


def test_repeated_readings_are_dropped_without_a_table_of_ids(spark, capsys):
    rows = spark.range(100).selectExpr("id % 40 AS reading_id", "'a' AS lot_id",
                                       "CAST(timestamp_seconds(id % 40) AS timestamp_ntz) AS ts")
    seq = chunked_distinct(rows)
    assert sorted(r.reading_id for r in seq.collect()) == list(range(40))
    seq.explain()
    assert "Aggregate" not in capsys.readouterr().out


def test_tasks_grow_with_the_rows_and_rows_without_time_are_dropped(spark, monkeypatch):
    monkeypatch.setattr("lotprice.operators.sequence.ROWS_PER_TASK", 50)
    rows = spark.range(400).selectExpr("id AS reading_id", "concat('lot', id % 40) AS lot_id",
                                       "IF(id = 7, NULL, CAST(timestamp_seconds(id) AS timestamp_ntz)) AS ts")
    seq = chunked_distinct(rows)
    assert seq.rdd.getNumPartitions() == 9
    assert seq.count() == 399
