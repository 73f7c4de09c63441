"""Interleave sources by target weights with Pfair scheduling.

Each source's documents form blocks. Block j of a source with weight w may be
placed from time floor(j / w) on and must be placed by ceil((j + 1) / w); among
the blocks that may be placed, the one with the earliest deadline goes next. At
any time every source is then less than one block away from its target.

The schedule repeats after each cycle, in which every source has a whole number of
slots. One cycle is computed once, whatever the number of documents, and every
document finds its place by arithmetic.
"""

from __future__ import annotations

import heapq
import math
from fractions import Fraction

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ROWS_PER_BUCKET = 2_000
LONGEST_CYCLE = 1_000_000


def _name(source: str | None) -> tuple[bool, str]:
    return source is not None, source or ""


def cycle_shares(weights: dict[str | None, float], slots: int) -> dict[str | None, int]:
    """The slots of each source in a cycle.

    Weights in the ratio of whole numbers whose sum is at most ``LONGEST_CYCLE``
    are met exactly. Others are rounded to a cycle of ``slots`` (largest
    remainders), with at least one slot each.
    """
    if any(not 0 < weight < math.inf for weight in weights.values()):
        raise ValueError("weights must be positive")
    exact = {source: Fraction(weight) for source, weight in weights.items()}
    unit = Fraction(math.gcd(*(w.numerator for w in exact.values())), math.lcm(*(w.denominator for w in exact.values())))
    total = sum(exact.values())
    if total / unit <= LONGEST_CYCLE:
        return {source: int(weight / unit) for source, weight in exact.items()}
    slots = max(slots, 10 * len(weights))
    exact = {source: slots * weight / total for source, weight in exact.items()}
    shares = {source: max(1, int(value)) for source, value in exact.items()}
    order = sorted(exact, key=lambda s: (shares[s] - exact[s], _name(s)))
    for k in range(slots - sum(shares.values())):
        shares[order[k % len(order)]] += 1
    while sum(shares.values()) > slots:
        shares[max(shares, key=lambda s: (shares[s] - exact[s] if shares[s] > 1 else -1, _name(s)))] -= 1
    return shares


def pfair_cycle(shares: dict[str | None, int]) -> dict[str | None, list[int]]:
    """The slots of each source's blocks within one cycle."""
    cycle = sum(shares.values())
    placed: dict[str | None, list[int]] = {source: [] for source in shares}
    released: dict[int, list[tuple[int, int, str | None]]] = {}
    for number, source in enumerate(sorted(shares, key=_name)):
        share = shares[source]
        for j in range(share):
            deadline = -(-(j + 1) * cycle // share)
            released.setdefault(j * cycle // share, []).append((deadline, number, source))
    waiting: list[tuple[int, int, str | None]] = []
    for slot in range(cycle):
        for block in released.get(slot, []):
            heapq.heappush(waiting, block)
        placed[heapq.heappop(waiting)[2]].append(slot)
    return placed


def tempered_weights(docs: DataFrame, power: float = 0.5, parts: int = 100_000) -> dict[str | None, int]:
    """Target weights that flatten the sources' sizes (documents ** ``power``), as
    whole numbers of about ``parts`` in all, at least one each."""
    sizes = {row["source"]: float(row["count"]) ** power for row in docs.groupBy("source").count().collect()}
    return {source: max(1, round(parts * size / sum(sizes.values()))) for source, size in sizes.items()}


def mix_sources(docs: DataFrame, weights: dict[str | None, float], block_rows: int = 8,
                slots: int = 100_000) -> DataFrame:
    """``docs`` with ``mix_position``; read in this order, sources follow their
    target ``weights`` (source -> weight; null is a source too).

    No document is dropped or repeated. While all sources last, each is less
    than one block of ``block_rows`` documents away from its target, however many
    documents there are; see ``cycle_shares`` for weights that are not in the ratio
    of whole numbers. The slots of a source that has run out stay empty, so
    positions may have gaps and the others keep their proportions. Every source of
    ``docs`` needs a weight. Documents of one source come in an order that depends
    on their ids only. An existing column ``mix_position`` is replaced; all others
    stay as they are, whatever their names.
    """
    spark = docs.sparkSession
    if not weights:
        return docs.withColumn("mix_position", F.lit(None).cast("long"))
    shares = cycle_shares(weights, slots)
    cycle = sum(shares.values())
    share_of = spark.createDataFrame(list(shares.items()), "of string, share int")
    slot_of = spark.createDataFrame(pd.concat(
        [pd.DataFrame({"of": pd.Series([source] * len(placed), dtype=object), "turn": range(len(placed)), "slot": placed})
         for source, placed in pfair_cycle(shares).items()]), "of string, turn long, slot long")

    # Number each source's documents without gathering a source in one place:
    # by bucket, then add the sizes of the buckets before.
    buckets = docs.count() // ROWS_PER_BUCKET + 1
    keyed = docs.select(F.col("source").alias("from"), F.col("doc_id").alias("id"),
                        F.pmod(F.xxhash64("doc_id"), F.lit(buckets)).alias("bucket"),
                        F.struct(*(docs[f"`{c}`"] for c in docs.columns if c.lower() != "mix_position")).alias("row"))
    before = Window.partitionBy("source").orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    starts = (keyed.groupBy(F.col("from").alias("source"), F.col("bucket").alias("at")).count()
              .withColumn("before", F.coalesce(F.sum("count").over(before), F.lit(0)))
              .join(F.broadcast(share_of), F.col("source").eqNullSafe(F.col("of")), "left")
              .select("source", "at", "before",
                      F.coalesce("share", F.raise_error(F.lit("a source has no weight")).cast("int")).alias("share")))
    order = Window.partitionBy("from", "bucket").orderBy(F.xxhash64("id", F.lit(1)), "id")
    numbered = (keyed.withColumn("rank", F.row_number().over(order) - 1)
                .join(starts, F.col("from").eqNullSafe(F.col("source")) & (F.col("bucket") == F.col("at")))
                .withColumn("rank", F.col("before") + F.col("rank"))
                .withColumn("block", F.floor(F.col("rank") / block_rows)))
    return (numbered.join(F.broadcast(slot_of), F.col("from").eqNullSafe(F.col("of"))
                          & (F.col("block") % F.col("share") == F.col("turn")))
            .select("row.*", ((F.floor(F.col("block") / F.col("share")) * cycle + F.col("slot")) * block_rows
                              + F.col("rank") % block_rows).cast("long").alias("mix_position")))
