from lotprice.operators import readings
from lotprice.operators.readings import distinct_readings, encoded, reject_reason
from lotprice.plans.readings import prepare_readings_frame, prepared_reason


def test_tasks_that_deduplicate_grow_in_number_not_in_size(spark, monkeypatch):
    monkeypatch.setattr(readings, "ROWS_PER_TASK", 100)
    rows = spark.range(1000).selectExpr("id % 990 AS reading_id")
    distinct = distinct_readings(rows)
    assert distinct.count() == 990
    assert distinct.rdd.getNumPartitions() == 11


def test_prepared_readings_keep_their_reject_reason(spark, raw):
    good = ["a", 100, 50, "car", "low", 1, 0, "01-02-2025", "08:00:00"]
    rows = [[0, *good]]
    for place, value in ((1, None), (2, None), (3, "boat"), (4, "High"), (5, None), (6, None), (7, "31-02-2025"), (8, None)):
        rows.append([place, *good[:place], value, *good[place + 1:]])
    df = raw(rows)
    expected = {r.reading_id: r.reason for r in encoded(df).select("reading_id", reject_reason().alias("reason")).collect()}
    assert {r.reading_id: r.reason for r in prepare_readings_frame(df).select("reading_id", prepared_reason().alias("reason")).collect()} == expected
    assert len(set(expected.values())) == 5


def test_only_written_columns_are_deduplicated(spark, sf_dir, monkeypatch):
    from lotprice.plans import readings
    seen, distinct = [], readings.distinct_readings
    monkeypatch.setattr(readings, "distinct_readings", lambda rows: seen.append(rows.columns) or distinct(rows))
    assert readings.rejected_readings(spark, sf_dir).count()
    assert [set(c) for c in seen] == [{*readings.PREPARED_COLUMNS, "reason"}]
