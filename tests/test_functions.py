import math
from datetime import datetime

from pyspark.sql import functions as F

from lotprice.functions.labels import traffic_level, vehicle_weight
from lotprice.functions.pricing import clamp, occupancy_ratio
from lotprice.functions.times import day_end, day_first_timestamp, day_key, year_first_timestamp


def test_day_first_parse(spark):
    cases = [
        ("04-03-2025", "08:00:00", datetime(2025, 3, 4, 8, 0, 0)),
        ("4-3-2025", "8:0:0", datetime(2025, 3, 4, 8, 0, 0)),
        ("31-12-2025", "23:59:59", datetime(2025, 12, 31, 23, 59, 59)),
        ("31-02-2025", "08:00:00", None),
        ("00-04-2025", "08:00:00", None),
        ("2025-03-04", "08:00:00", None),
        ("04-03-2025", "08:05", None),
        ("04-03-2025", "24:00:00", None),
        ("04-03-2025", None, None),
        (None, "08:00:00", None),
        ("29-02-2024", "12:00:00", datetime(2024, 2, 29, 12, 0, 0)),
        ("29-02-2025", "12:00:00", None),
    ]
    df = spark.createDataFrame([(d, t) for d, t, _ in cases], "d string, t string")
    got = [r[0] for r in df.select(day_first_timestamp("d", "t")).collect()]
    assert got == [e for _, _, e in cases]
    assert dict(df.select(day_first_timestamp("d", "t").alias("ts")).dtypes)["ts"] == "timestamp_ntz"


def test_year_first_parse_and_day_key(spark):
    df = spark.createDataFrame([("2025-03-04 08:00:00",), ("2025-03-04T08:00:00",),
                                ("2025-03-04 08:00",), (None,)], "s string")
    rows = df.select(year_first_timestamp("s").alias("t")).select(
        "t", day_key("t").alias("k"), day_end("t").alias("e")).collect()
    assert rows[0].t == datetime(2025, 3, 4, 8) and rows[0].k == "2025-03-04T00:00:00"
    assert rows[0].e == datetime(2025, 3, 5)
    assert all(r.t is None and r.k is None for r in rows[1:])


def test_labels_are_exact(spark):
    df = spark.createDataFrame([("low", "car"), ("average", "bike"), ("high", "cycle"),
                                ("High", "truck"), (" average", "truck "), ("medium", "bus"),
                                ("", ""), (None, None)], "t string, v string")
    rows = df.select(traffic_level("t"), vehicle_weight("v")).collect()
    assert [r[0] for r in rows] == [1, 2, 3, None, None, None, None, None]
    assert [r[1] for r in rows] == [1.0, 0.5, 0.3, 1.5, None, None, None, None]


def test_ratio_and_clamp(spark):
    df = spark.createDataFrame([(50, 100), (300, 0), (-5, 100), (None, 100), (10, -20)],
                               "o bigint, c bigint")
    got = [r[0] for r in df.select(occupancy_ratio("o", "c")).collect()]
    assert got == [0.5, 300.0, -0.05, None, -0.5]
    x = spark.createDataFrame([(1.0,), (60.0,), (None,), (float("nan"),), (7.5,)], "x double")
    clamped = [r[0] for r in x.select(clamp(F.col("x"), 5.0, 50.0)).collect()]
    assert clamped == [5.0, 50.0, 5.0, 5.0, 7.5]
    assert not any(isinstance(v, float) and math.isnan(v) for v in clamped)
