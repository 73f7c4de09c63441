"""Parquet tables of the project and the written outputs of jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = ("lots", "lot_readings", "feature_stream", "feed_lines", "price_postings")


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the project tables stored as ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(data_dir, name))


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None,
                mode: str = "errorifexists", dynamic: bool = False,
                fmt: str = "parquet") -> DataFrame:
    """Write ``df`` and return the written table read back.

    Reading back cuts the lineage: the caller's result is exactly what was
    stored, and a lost executor costs a file read instead of a recomputation.
    An existing table is left alone unless ``mode`` is ``"overwrite"``;
    ``dynamic`` then replaces only the partitions present in ``df``.
    """
    writer = df.write.mode(mode).format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if dynamic:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    writer.save(path)
    spark = df.sparkSession
    spark.catalog.refreshByPath(path)
    return spark.read.format(fmt).load(path)


def in_name_order(spark: SparkSession, folder: str) -> None:
    """Give the files just written to ``folder`` modification times in the order of
    their names, a millisecond apart. Parts of a sorted table are written at the same
    time, and a stream would take them in the order in which they were finished."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    parts = sorted((p for p in files.listStatus(path) if p.getPath().getName().startswith("part-")),
                   key=lambda p: p.getPath().getName())
    first = min((p.getModificationTime() for p in parts), default=0) - len(parts)
    for k, part in enumerate(parts):
        files.setTimes(part.getPath(), first + k, -1)
