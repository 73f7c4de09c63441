"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from lotprice.session import output_path


def new_folder(spark: SparkSession, name: str) -> str:
    """Path of a folder of its own, not made yet, under ``lotprice/work``."""
    return output_path(spark, "work", f"{name}-{uuid.uuid4().hex}")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder of its own and read it back.

    Later steps then start from files that every executor reaches, so a lost
    executor costs a file read. The folders, under ``lotprice/work`` in the
    shared folder, may be deleted once no job uses their results.
    """
    path = new_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def few_rows_at_once(spark: SparkSession, rows: int) -> Iterator[None]:
    """Read at most so many rows at once from files, and hand as many to Python
    steps, in jobs that run inside. For tables whose rows are large."""
    settings = ["spark.sql.execution.arrow.maxRecordsPerBatch", "spark.sql.parquet.columnarReaderBatchSize"]
    before = [spark.conf.get(setting) for setting in settings]
    for setting in settings:
        spark.conf.set(setting, rows)
    try:
        yield
    finally:
        for setting, value in zip(settings, before):
            spark.conf.set(setting, value)
