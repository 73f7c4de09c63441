"""Keyed table maintenance without a transactional table format.

``upsert_partitions`` emulates ``MERGE INTO`` for a table partitioned by a
column: only the partitions present in the updates are read, merged by key
and rewritten (dynamic partition overwrite), so a rerun with the same updates
leaves the table unchanged.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_fresh(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet table that this session may just have written.

    The session caches file listings per path; after an append or a
    partition swap the cached listing would miss new files or name deleted
    ones, so it is refreshed first."""
    spark.catalog.refreshByPath(path)
    return spark.read.parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path)


def upsert_partitions(updates: DataFrame, path: str, keys: Sequence[str], partition_col: str,
                      initial: DataFrame | None = None) -> DataFrame:
    """Merge ``updates`` into the table at ``path`` by ``keys``.

    Matched keys take the update's row, new keys are inserted, all other rows
    are kept. When the table does not exist it is created from ``initial``
    (if given) merged with ``updates``. Returns the stored table.
    """
    spark = updates.sparkSession
    columns = updates.columns
    if path_exists(spark, path):
        touched = updates.select(partition_col).distinct()
        current = read_fresh(spark, path).join(touched, partition_col, "left_semi")
        updates = updates.select(*columns)
    elif initial is not None:
        current = initial.select(*columns)
    else:
        current = None
    merged = updates
    if current is not None:
        kept = current.join(updates.select(*keys), list(keys), "left_anti")
        merged = kept.select(*columns).unionByName(updates)
    # Written to a staging folder first: the target's partitions are read
    # above, so they cannot be overwritten by the same job.
    staging = path.rstrip("/") + "__staging"
    clustered(merged, partition_col, list(keys)).write.mode("overwrite").partitionBy(
        partition_col).parquet(staging)
    (read_fresh(spark, staging).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(partition_col).parquet(path))
    return read_fresh(spark, path)


def clustered(df: DataFrame, partition_col: str, spread: Sequence[str]) -> DataFrame:
    """Range-partition on the table partition column and ``spread`` columns,
    so each small table partition is written as one file while a very large
    one is still split across several tasks."""
    return df.repartitionByRange(partition_col, *spread) if spread else df


def replace_partitions(df: DataFrame, path: str, partition_by: Sequence[str]) -> DataFrame:
    """Replace the partitions that ``df`` has rows for and return the whole table.

    ``df`` may read other partitions of the same table, but none that it
    replaces. Rows are gathered by partition, so that each has few files, and a
    very large one is written by several tasks."""
    spark = df.sparkSession
    (df.hint("rebalance", *map(F.col, partition_by)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by).parquet(path))
    spark.catalog.refreshByPath(path)
    return spark.read.schema(df.schema).parquet(path)


def overwrite_partitions(df: DataFrame, path: str, partition_col: str,
                         spread: Sequence[str] = ()) -> DataFrame:
    """Replace only the ``partition_col`` partitions present in ``df``.

    ``df`` may be computed from the table itself, so it is first written to
    a staging folder and then swapped in with dynamic partition overwrite.
    """
    spark = df.sparkSession
    staging = path.rstrip("/") + "__staging"
    clustered(df, partition_col, spread).write.mode("overwrite").partitionBy(
        partition_col).parquet(staging)
    (read_fresh(spark, staging).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(partition_col).parquet(path))
    return read_fresh(spark, path)
