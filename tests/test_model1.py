import random

import pytest
from pyspark.sql import functions as F

from lotprice.operators.readings import rows_per_day
from lotprice.operators.running import running_price
from lotprice.plans.running import running_price_frame

from test_model2 import GOLDEN


def sequential(rows, start=10.0, alpha=2.0, lo=5.0, hi=50.0):
    """Brute force: walk each lot's readings in (ts, id) order."""
    out, last = {}, {}
    for lot, ts, rid, occ, cap in sorted(rows, key=lambda r: (r[0], r[1], r[2])):
        p = last.get(lot, start)
        if occ is None or cap is None:
            p = lo
        else:
            p = min(max(p + alpha * occ / (cap if cap != 0 else 1), lo), hi)
        last[lot] = p
        out[rid] = p
    return out


def test_golden_running_price(raw):
    got = {r.reading_id: r.price for r in running_price_frame(raw(GOLDEN)).collect()}
    assert got == pytest.approx({1: 11.0, 2: 10.4, 3: 13.0, 4: 10.9, 5: 13.5, 6: 13.1, 7: 50.0})


@pytest.mark.parametrize("occupancies,expected", [
    ([1900, 100, 100], [48.0, 50.0, 50.0]),
    ([3000, -200, 50], [50.0, 46.0, 47.0]),
    ([-400, 50], [5.0, 6.0]),
    ([50, None, 50], [11.0, 5.0, 6.0]),
])
def test_edge_cases(raw, occupancies, expected):
    rows = [(i + 1, "L", 100, o, "car", "low", 0, 0, "04-03-2024", f"{8 + i}:00:00")
            for i, o in enumerate(occupancies)]
    got = running_price_frame(raw(rows)).orderBy("ts").collect()
    assert [r.price for r in got] == pytest.approx(expected)


def test_same_second_orders_by_id(raw):
    rows = [(2, "L", 100, 100, "car", "low", 0, 0, "04-03-2024", "08:00:00"),
            (1, "L", 100, 50, "car", "low", 0, 0, "04-03-2024", "08:00:00")]
    got = {r.reading_id: r.price for r in running_price_frame(raw(rows)).collect()}
    assert got == pytest.approx({1: 11.0, 2: 13.0})


@pytest.mark.parametrize("target_rows", [1, 7, 1000])
def test_chunked_scan_matches_sequential(spark, target_rows):
    rng = random.Random(target_rows)
    rows = []
    for rid in range(600):
        lot = rng.choice(["hot", "hot", "hot", "b", "c"])
        ts = f"2024-03-{rng.randint(1, 9):02d} {rng.randint(0, 23):02d}:{rng.randint(0, 59):02d}:00"
        occ = None if rng.random() < 0.05 else rng.randint(-60, 120)
        cap = rng.choice([0, 50, 100, None, 100])
        rows.append((lot, ts, rid, occ, cap))
    df = spark.createDataFrame(rows, "lot_id string, t string, reading_id bigint, "
                               "Occupancy bigint, Capacity bigint")
    df = df.withColumn("ts", F.to_timestamp_ntz("t"))
    got = {r.reading_id: (r.price, r.seq) for r in
           running_price(df, target_rows=target_rows).collect()}
    expected = sequential([(lot, ts, rid, occ, cap) for lot, ts, rid, occ, cap in rows])
    assert {k: v[0] for k, v in got.items()} == pytest.approx(expected, abs=1e-9)
    seqs = {}
    for lot, ts, rid, _o, _c in sorted(rows, key=lambda r: (r[0], r[1], r[2])):
        seqs[rid] = seqs.setdefault(("n", lot), 0) + 1
        seqs[("n", lot)] = seqs[rid]
    assert all(got[rid][1] == seqs[rid] for rid in got)


def test_continues_from_given_prices(spark):
    df = spark.createDataFrame([("a", "2024-03-01 08:00:00", 1, 10, 100),
                                ("b", "2024-03-01 08:00:00", 2, 10, 100)],
                               "lot_id string, t string, reading_id bigint, Occupancy bigint, "
                               "Capacity bigint").withColumn("ts", F.to_timestamp_ntz("t"))
    starts = spark.createDataFrame([("a", 49.9)], "lot_id string, price double")
    got = {r.lot_id: r.price for r in running_price(df, starts=starts).collect()}
    assert got == pytest.approx({"a": 50.0, "b": 10.2})


def test_rows_per_day_reads_dates_only(raw):
    rows = [(k, lot, 100, 10, "car", "low", 0, 0, day, time) for k, (lot, day, time) in enumerate([
        ("a", "04-03-2024", "08:00:00"), ("a", "4-3-2024", "unreadable"), ("a", "05-03-2024", "08:00:00"),
        ("b", "31-02-2024", "08:00:00"), (None, "04-03-2024", "08:00:00")])]
    assert {(r.lot_id, r.day.day, r.n) for r in rows_per_day(raw(rows)).collect()} == {("a", 4, 2), ("a", 5, 1)}


def test_kept_columns_come_with_the_prices(raw):
    rows = [(k, "a", 100, k * 10, "car", "low", 0, 0, "04-03-2024", f"0{k}:00:00") for k in (3, 1, 2)]
    got = running_price_frame(raw(rows), keep=["Occupancy"]).orderBy("seq").collect()
    assert [(r.reading_id, r.Occupancy) for r in got] == [(1, 10), (2, 20), (3, 30)]
