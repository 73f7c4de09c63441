"""Jobs called again after their tables changed."""

import os
import tempfile
from datetime import date, datetime, timezone

from lotprice.functions.times import day_first_timestamp, year_first_timestamp
from lotprice.plans import daily, live
from lotprice.sources.feed_files import parsed_lines
from lotprice.streaming.feed import FEED_SCHEMA

from test_model2 import GOLDEN

POSTING = ("posting_id long, SystemCodeNumber string, price_date date, price double, posted_at timestamp, "
           "channel string, note string")
NOON = datetime(2025, 3, 3, 12, tzinfo=timezone.utc)


def folder():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_live_job_sees_rows_added_later(spark):
    data = folder()
    row = (1, "A", "2025-03-03 08:00:00", 1, 10, 0, 1, 0, 1.0, NOON)
    path = os.path.join(data, "feature_stream.parquet")
    spark.createDataFrame([row], FEED_SCHEMA).write.parquet(path)
    assert live.stream_dedup_readings(spark, data).count() == 1
    spark.createDataFrame([(2, *row[1:])], FEED_SCHEMA).write.mode("append").parquet(path)
    assert live.stream_dedup_readings(spark, data).count() == 2


def test_results_of_two_datasets_can_be_held_together(spark, raw):
    results = []
    for rows in (GOLDEN, GOLDEN[:1]):
        data = folder()
        raw(rows).write.parquet(os.path.join(data, "lot_readings.parquet"))
        results.append(daily.daily_price(spark, data))
    assert results[0].count() > results[1].count() == 1


def test_times_that_do_not_exist_are_null(spark):
    rows = [("04-03-2025", "08:00:60"), ("04-03-2025", "08:00:00\n"), ("04-03-2025", "8:0:59")]
    got = spark.createDataFrame(rows, "d string, t string").select(day_first_timestamp("d", "t")).collect()
    assert [r[0] is None for r in got] == [True, True, False]
    texts = [("2025-03-04 08:00:60",), ("2025-03-04 08:00:00\n",), ("2025-03-04 08:00:59",)]
    got = spark.createDataFrame(texts, "t string").select(year_first_timestamp("t")).collect()
    assert [r[0] is None for r in got] == [True, True, False]


def test_header_with_two_unnamed_columns(spark):
    lines = [("a.csv", 1, "ID,,SystemCodeNumber,,Occupancy"), ("a.csv", 2, "7,x,A,y,3")]
    row = parsed_lines(spark.createDataFrame(lines, "file_name string, line_no long, line string")).first()
    assert (row.ID, row.SystemCodeNumber, row.Occupancy, row.reason) == (7, "A", 3, None)
