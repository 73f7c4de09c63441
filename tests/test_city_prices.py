"""Jobs that compare lots with their neighbours, and prices with what they earn."""

import math
import os
import tempfile
from datetime import datetime

import duckdb
import numpy as np
import pytest

from lotprice.plans import pricing_rules
from lotprice.plans.daily import daily_price_frame, lot_daily_price_frame
from lotprice.plans.delivery import price_delivered_files

from test_model2 import GOLDEN, ODD


def close(a, b):
    return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9) if isinstance(a, float) and isinstance(b, float) else a == b


def test_caller_rule_replaces_the_whole_pricing(raw):
    rule = pricing_rules.swing_price
    pooled = {r.t: r.price for r in daily_price_frame(raw(GOLDEN + ODD), rule=rule).collect()}
    assert pooled == {
        datetime(2024, 3, 5): pytest.approx(8 + 4 * 60 / 200 + 20 / 4),
        datetime(2024, 3, 6): pytest.approx(8 + 4 * 195 / 200 + 14 / 2 + 2.5 / 2),
        datetime(2024, 3, 8): pytest.approx(9.0),
    }
    one_lot = [r for r in GOLDEN if r[1] == "A"]
    assert ({(r.t, r.price) for r in daily_price_frame(raw(one_lot), rule=rule).collect()}
            == {(r.t, r.price) for r in lot_daily_price_frame(raw(one_lot), rule=rule).collect()})


def fitted_slope(rows):
    """Least squares with one indicator column per lot and per day."""
    lots, days = sorted({r[0] for r in rows}), sorted({r[1] for r in rows})
    table = np.zeros((len(rows), 1 + len(lots) + len(days)))
    for i, (lot, day, price, _ratio) in enumerate(rows):
        table[i, [0, 1 + lots.index(lot), 1 + len(lots) + days.index(day)]] = price, 1, 1
    return np.linalg.lstsq(table, np.array([r[3] for r in rows]), rcond=None)[0][0]


HEADER = "ID,SystemCodeNumber,Capacity,Occupancy,VehicleType,TrafficConditionNearby,QueueLength,IsSpecialDay,LastUpdatedDate,LastUpdatedTime"


def test_delivered_files_become_live_prices(spark):
    """Made-up deliveries: another column order, a repeat, damaged lines, a second run."""
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    files, root = os.path.join(base, "in"), os.path.join(base, "out")
    os.makedirs(os.path.join(files, "north"))

    def deliver(name, *lines):
        with open(os.path.join(files, name), "w", newline="") as out:
            out.write("\n".join(lines) + "\n")

    first = [HEADER, "1,A,100,50,car,low,2,0,4-3-2024,08:00:00", "", "2,A,100,70,truck,high,4,1,04-03-2024,9:0:0",
             "3,A,100,70,bus,high,4,1,04-03-2024,9:0:0", "4,A,100"]
    deliver("a.csv", *first)
    deliver("a_resent.csv", *first)
    deliver("north/b.csv", "﻿LastUpdatedTime,ID,SystemCodeNumber,Capacity,Occupancy,VehicleType,"
            "TrafficConditionNearby,QueueLength,IsSpecialDay,LastUpdatedDate\r",
            '07:00:00,5,"B,1",40.0,10,bike,average,0,0,05-03-2024\r')
    days = price_delivered_files(spark, files, root).collect()
    assert [(r.t, r.occ_max, r.occ_min, r.cap, r.queue_sum, r.queue_count, r.traffic_sum, r.special_max,
             r.vweight_sum) for r in days] == [(datetime(2024, 3, 5), 70, 50, 100, 6, 2, 4, 1, 2.5)]
    assert days[0].price == pytest.approx(10 + 0.1 * (0.6 + 1.5 - 0.6 + 2 + 1.25))
    lines = spark.read.parquet(f"{root}/rejected_lines/*").collect()
    assert sorted((r.file_name.rsplit("/", 1)[1], r.line_no, r.reason) for r in lines) == [
        ("a.csv", 6, "field_count"), ("a_resent.csv", 6, "field_count")]
    assert [(r.reading_id, r.reason) for r in spark.read.parquet(f"{root}/rejected_readings/*").collect()] == [
        (3, "bad_vehicle")]

    assert price_delivered_files(spark, files, root).collect() == days
    deliver("c.csv", HEADER, "6,A,100,30,car,low,0,0,05-03-2024,10:00:00", "7,A,100,30,car,low,0,0,06-03-2024,10:00:00")
    later = {r.t: r.queue_count for r in price_delivered_files(spark, files, root).collect()}
    assert later == {datetime(2024, 3, 5): 2, datetime(2024, 3, 6): 2}
