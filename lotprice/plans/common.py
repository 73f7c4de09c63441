"""Shared loading helpers for the jobs."""

from __future__ import annotations

import hashlib
import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from lotprice.session import output_path
from lotprice.sources.tables import read_table, write_table


def raw_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "lot_readings")


def lots(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "lots")


def feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "feature_stream")


def feed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "feed_lines")


def postings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "price_postings")


def dataset_tag(data_dir: str) -> str:
    """A short stable name for an input location, so tables maintained by
    merging (histories, prices in force) are kept apart per dataset."""
    return hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:12]


def run_name() -> str:
    """A new name for a run; names sort by time."""
    started = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"run-{started}-{uuid.uuid4().hex[:8]}"


def run_path(spark: SparkSession, name: str) -> str:
    """A new folder for one run's output ``name``, named by time."""
    return output_path(spark, name, run_name())


def publish(df: DataFrame, name: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as a new output of the job ``name`` and return what was stored.

    Every run has its own folder, so results of earlier runs and of other
    datasets stay readable. The last folder by name is the latest run."""
    return write_table(df, run_path(df.sparkSession, name), partition_by=partition_by)
