from datetime import datetime

import pytest
from pyspark.sql import functions as F

from lotprice.functions.pricing import DEFAULT_COEFFICIENTS, scaled_price
from lotprice.operators.demand import with_price
from lotprice.plans.daily import daily_price_frame, lot_daily_price_frame

# Made-up readings: every label, both sides of midnight, an over-full lot,
# zero capacity and an empty day, in shuffled order.
GOLDEN = [
    (5, "A", 100, 25, "car", "low", 1, 1, "05-03-2024", "00:00:00"),
    (1, "A", 100, 50, "car", "low", 2, 0, "04-03-2024", "08:00:00"),
    (7, "C", 0, 300, "car", "low", 0, 0, "07-03-2024", "10:00:00"),
    (2, "B", 200, 40, "bike", "average", 0, 0, "04-03-2024", "08:00:00"),
    (4, "B", 200, 50, "cycle", "average", 4, 0, "04-03-2024", "23:59:59"),
    (3, "A", 100, 100, "truck", "high", 6, 0, "04-03-2024", "12:00:00"),
    (6, "B", 200, 220, "truck", "high", 9, 0, "05-03-2024", "09:30:00"),
]
# Odd rows that must be left out of Model 2: unknown labels, bad date, repeat.
ODD = [
    (8, "A", 100, 10, "bus", "low", 0, 0, "04-03-2024", "09:00:00"),
    (9, "A", 100, 10, "car", "High", 0, 0, "04-03-2024", "09:00:00"),
    (10, "A", 100, 10, "car", "low", 0, 0, "31-02-2024", "09:00:00"),
    (11, "A", None, 10, "car", "low", 0, 0, "04-03-2024", "09:00:00"),
    (1, "A", 100, 50, "car", "low", 2, 0, "04-03-2024", "08:00:00"),
]


def test_pooled_daily_price(raw):
    rows = daily_price_frame(raw(GOLDEN + ODD)).orderBy("t").collect()
    assert [r.t for r in rows] == [datetime(2024, 3, 5), datetime(2024, 3, 6), datetime(2024, 3, 8)]
    assert [(r.occ_max, r.occ_min, r.cap, r.queue_sum, r.queue_count, r.traffic_sum,
             r.special_max) for r in rows] == [(100, 40, 200, 12, 4, 8, 0),
                                               (220, 25, 200, 10, 2, 4, 1),
                                               (300, 300, 0, 0, 1, 1, 0)]
    assert [r.vweight_sum for r in rows] == [3.3, 2.5, 1.0]
    assert [r.price for r in rows] == pytest.approx([10.2075, 10.57625, 20.0], abs=1e-9)


def test_lot_daily_price(raw):
    rows = lot_daily_price_frame(raw(GOLDEN + ODD)).orderBy("lot_id", "t").collect()
    got = [(r.lot_id, r.t.day, r.readings) for r in rows]
    assert got == [("A", 5, 2), ("A", 6, 1), ("B", 5, 2), ("B", 6, 1), ("C", 8, 1)]
    assert [r.demand for r in rows] == pytest.approx([3.4, 3.45, 1.025, 6.2, 300.7], abs=1e-9)
    assert [r.price for r in rows] == pytest.approx([10.34, 10.345, 10.1025, 10.62, 20.0], abs=1e-9)


def test_pricer_guards(spark):
    cols = "occ_max bigint, occ_min bigint, cap bigint, queue_sum bigint, queue_count bigint, " \
           "traffic_sum bigint, special_max bigint, vweight_sum double"
    df = spark.createDataFrame([(50, 50, 100, 0, 0, 0, 0, 0.0), (0, 0, 100, 0, 1, 3, 0, 0.3),
                                (0, 0, 100, -200, 1, 1, 0, 1.0), (0, 0, 100, 400, 1, 1, 0, 1.0)],
                               cols)
    got = [r.price for r in with_price(df, DEFAULT_COEFFICIENTS, scaled_price,
                                       empty_defaults=True).collect()]
    assert got == pytest.approx([10.15, 9.94, 5.0, 20.0], abs=1e-9)


def test_custom_pricer_callable(raw):
    df = daily_price_frame(raw(GOLDEN))
    flat = with_price(df.drop("price"), DEFAULT_COEFFICIENTS, lambda d, c: F.lit(c.base) + d * 0)
    assert {r.price for r in flat.collect()} == {10.0}
