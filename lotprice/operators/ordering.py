"""Global ordering without a single-partition window."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from lotprice.session import shared_dir

_LOCAL_BITS = 33


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def global_position(df: DataFrame, order: list[Column], start: int = 0,
                    name: str = "position") -> DataFrame:
    """Add a gap-free rank (``start``, ``start + 1``, ...) in ``order``.

    The global sort range-partitions the data (balanced, no single task holds
    everything). ``monotonically_increasing_id`` then encodes (partition, local
    index); the sorted data is checkpointed so those ids are stable, per
    partition counts give offsets (one row per partition, so broadcasting the
    offsets is bounded by the partition count), and the rank is offset plus
    local index.
    """
    tagged = reliable_checkpoint(df.orderBy(*order).withColumn("_mid", F.monotonically_increasing_id()))
    pid = F.shiftright(F.col("_mid"), _LOCAL_BITS)
    local = F.col("_mid").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))
    counts = tagged.groupBy(pid.alias("_pid")).agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_pid",
        F.coalesce(F.sum("_n").over(Window.orderBy("_pid").rowsBetween(
            Window.unboundedPreceding, -1)), F.lit(0)).alias("_off"))
    out = (tagged.join(F.broadcast(offsets), pid == F.col("_pid"))
           .withColumn(name, (F.col("_off") + local + F.lit(start)).cast("bigint")))
    return out.drop("_mid", "_pid", "_off")
