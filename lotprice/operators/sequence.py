"""Ordered per-lot scans that stay parallel when one lot is very busy.

A lot's readings form a sequence in ``(ts, reading_id)`` order. A plain
``Window.partitionBy(lot)`` puts a whole lot in one task, so a lot holding a
third of all readings would become a single straggler (or an out-of-memory
task). Instead each lot's timeline is cut into *chunks*: contiguous time
slices whose width is chosen per lot from its busiest day, so a chunk holds
about ``target_rows`` readings at most (quiet lots get one chunk spanning months, a
busy lot gets slices of minutes). Work runs per ``(lot, chunk)`` and the small
per-chunk summaries carry state across chunk borders:

* ``previous_values`` - the previous reading's values (``lag``) across chunks;
* ``running_total`` - prefix sums across chunks (run numbering);
* ``operators.running`` - the bounded running price, a clamp recurrence whose
  steps compose like functions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from lotprice.functions.times import epoch_seconds
from lotprice.operators.ordering import reliable_checkpoint
from lotprice.operators.readings import ROWS_PER_TASK

DEFAULT_TARGET_ROWS = 1_000_000
# Largest number of lots whose chunk widths are broadcast to every task
# (about 30 bytes per lot); beyond it the widths are joined by a shuffle.
MAX_BROADCAST_KEYS = 2_000_000


def checked_broadcast(small: DataFrame, max_rows: int) -> DataFrame:
    """Materialise ``small`` and mark it for broadcast only if it has at most
    ``max_rows`` rows; otherwise return it for a shuffle join."""
    small = reliable_checkpoint(small)
    return F.broadcast(small) if small.count() <= max_rows else small


def row_counts(df: DataFrame, key: str) -> DataFrame:
    """``key, _rows``: the rows of each key, materialised."""
    return reliable_checkpoint(df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_rows")))


def slice_widths(df: DataFrame, counts: DataFrame, key: str = "lot_id", ts: str = "ts",
                 target_rows: int = DEFAULT_TARGET_ROWS, days: DataFrame | None = None) -> DataFrame:
    """``key, _k, _split`` for the keys with more than ``target_rows`` rows.

    A slice of a key is 86400 / 2**_k seconds wide (see ``with_chunks``); ``_split`` is
    whether its days fall into several. The times of other keys are not read.
    """
    busy = F.broadcast(counts.where(F.col("_rows") > target_rows).select(key))
    if days is None:
        days = df.join(busy, key, "left_semi").groupBy(key, F.to_date(ts).alias("day")).agg(F.count(F.lit(1)).alias("n"))
    else:
        days = days.join(busy, key, "left_semi")
    day = F.unix_date("day").cast("bigint") * 86400
    stats = days.groupBy(key).agg(F.max("n").alias("_n"), F.min(day).alias("_from"), F.max(day).alias("_to"))
    k = F.ceil(F.log2(F.col("_n") / F.lit(float(target_rows))))
    # Event times are whole seconds: slices below one second split nothing more.
    widths = stats.withColumn("_k", F.least(k, F.lit(17)).cast("int")).select(
        key, "_k", (_slice(F.col("_from")) != _slice(F.col("_to") + 86399)).alias("_split"))
    return checked_broadcast(widths, MAX_BROADCAST_KEYS)


def _slice(seconds: Column) -> Column:
    return F.floor(seconds.cast("double") * F.pow(F.lit(2.0), F.col("_k")) / F.lit(86400.0)).cast("bigint")


def sliced(df: DataFrame, widths: DataFrame, key: str = "lot_id", ts: str = "ts") -> DataFrame:
    """Add ``chunk`` by the ``widths`` of ``slice_widths``; it is 0 for keys without one."""
    number = F.when(F.col("_split"), _slice(epoch_seconds(ts))).otherwise(F.lit(0).cast("bigint"))
    return df.join(widths, key, "left").withColumn("chunk", number).drop("_k")


def with_chunks(df: DataFrame, key: str = "lot_id", ts: str = "ts",
                target_rows: int = DEFAULT_TARGET_ROWS, split: str | None = None,
                days: DataFrame | None = None, gather: bool = False) -> DataFrame:
    """Add ``chunk``: a time-slice number, increasing with ``ts`` within a key.

    A key with at most ``target_rows`` rows is one chunk. For others the slice width is
    86400 / 2**k seconds, with k chosen per key so that a slice of the key's busiest day
    holds about ``target_rows`` rows (k < 0 gives slices of several days). A stray row
    with a far-off date changes nothing. Slices align to midnight when k >= 0. Rows
    without a key are left out. ``split`` names a column to add, false for keys that
    have a single chunk. ``days`` may give ``key, day, n``, the most rows
    that a key has on each of its days, where reading all times to count them is dear.
    ``gather`` brings each chunk into one task, in as many tasks as the rows need.
    """
    counts = row_counts(df, key)
    chunked = sliced(df.where(F.col(key).isNotNull()), slice_widths(df, counts, key, ts, target_rows, days), key, ts)
    if split:
        chunked = chunked.withColumn(split, F.coalesce("_split", F.lit(False)))
    chunked = chunked.drop("_split")
    if not gather:
        return chunked
    rows = counts.agg(F.sum("_rows")).first()[0] or 0
    return chunked.repartition(rows // ROWS_PER_TASK + 1, key, "chunk")


def chunked_distinct(df: DataFrame, key: str = "lot_id", ts: str = "ts",
                     target_rows: int = DEFAULT_TARGET_ROWS, rid: str = "reading_id",
                     days: DataFrame | None = None) -> DataFrame:
    """Chunk ``df`` and drop rows without a time, and repeated ids, inside the
    ``(key, chunk)`` shuffle. (Before it, a filter on the time would parse it twice.)

    Copies of a reading share key and time, so they are neighbours in the order
    that every later step needs anyway: no second shuffle and no table of ids.
    """
    rows = with_chunks(df, key, ts, target_rows, days=days, gather=True)
    before = F.lag(rid).over(Window.partitionBy(key, "chunk").orderBy(ts, rid))
    return rows.withColumn("_before", before).where(
        F.col(ts).isNotNull() & ~F.col(rid).eqNullSafe(F.col("_before"))).drop("_before")


def previous_values(chunked: DataFrame, key: str, order: Sequence[str],
                    cols: Sequence[str], prefix: str = "prev_") -> DataFrame:
    """Add ``prev_<col>``: the values of the previous row of the key's sequence.

    Within a chunk this is ``lag``; the first row of a chunk takes the last row
    of the key's previous non-empty chunk from a one-row-per-chunk summary.
    """
    w = Window.partitionBy(key, "chunk").orderBy(*order)
    local = chunked.select("*", F.row_number().over(w).alias("_pos"),
                           *[F.lag(c).over(w).alias(prefix + c) for c in cols])
    last = (chunked.groupBy(key, "chunk")
            .agg(F.max_by(F.struct(*[F.col(c).alias(c) for c in cols]),
                          F.struct(*order)).alias("_last")))
    carried = last.select(key, "chunk", F.lag("_last").over(
        Window.partitionBy(key).orderBy("chunk")).alias("_carry"))
    out = local.join(carried, [key, "chunk"], "left")
    for c in cols:
        out = out.withColumn(prefix + c, F.when(F.col("_pos") == 1, F.col("_carry")[c])
                             .otherwise(F.col(prefix + c)))
    return out.drop("_pos", "_carry")


def running_total(chunked: DataFrame, key: str, order: Sequence[str], value: Column,
                  name: str) -> DataFrame:
    """Add ``name``: the running sum of ``value`` over the key's sequence."""
    w = (Window.partitionBy(key, "chunk").orderBy(*order)
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    local = chunked.withColumn("_v", value).withColumn("_local", F.sum("_v").over(w))
    totals = local.groupBy(key, "chunk").agg(F.sum("_v").alias("_tot"))
    offsets = totals.select(key, "chunk", F.coalesce(F.sum("_tot").over(
        Window.partitionBy(key).orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)),
        F.lit(0)).alias("_off"))
    return (local.join(offsets, [key, "chunk"], "left")
            .withColumn(name, (F.col("_off") + F.col("_local")).cast("bigint"))
            .drop("_v", "_local", "_off"))


def runs(chunked: DataFrame, key: str, order: Sequence[str], value: str,
         breaks_on_null: bool = True) -> DataFrame:
    """Number maximal runs of equal ``value`` in each key's sequence.

    Adds ``run``: 1 for the key's first run, increasing by one at every change
    of ``value`` (a null value, when ``breaks_on_null``, is its own break and
    never joins a neighbour's run).
    """
    with_prev = previous_values(chunked, key, order, [value], prefix="_prev_")
    cur, prev = F.col(value), F.col("_prev_" + value)
    if breaks_on_null:
        same = cur.isNotNull() & prev.isNotNull() & (cur == prev)
    else:
        same = cur.eqNullSafe(prev)
    # The key's very first row has no previous row and starts run 1.
    flagged = with_prev.withColumn("_start", F.when(same, F.lit(0)).otherwise(F.lit(1)))
    return running_total(flagged.drop("_prev_" + value), key, order, F.col("_start"),
                         "run").drop("_start")
