"""Model 1: the bounded running price of each lot.

For each lot in ``(ts, reading_id)`` order, starting from ``start``::

    step  = alpha * occupancy / (capacity, or 1 when it is 0)
    price = min(max(previous + step, floor), ceiling)

and a reading with a missing occupancy or capacity is priced at ``floor``,
the lot continuing from there. The bounded value is carried, so the rule is a
recurrence, not a capped running sum.

A step is the function ``x -> clamp(x + a, lo, hi)``; such functions compose
into the same form: ``f`` then ``g`` is
``(a_f + a_g, clamp(lo_f + a_g), clamp(hi_f + a_g))`` (Blelloch's prefix-scan
idea). So each lot's timeline is cut into chunks (``operators.sequence``):

1. per chunk, fold its steps into one ``(a, lo, hi)`` summary;
2. per lot, chain the summaries in order to get every chunk's start price
   (one small row per chunk);
3. per chunk, walk its readings sequentially from that start.

Most lots have a single chunk, which starts from the seed, so only the others
are summarised, and only their days are counted. Both passes read sorted rows in small batches and carry the
price from one to the next: a task holds one batch, and thousands of quiet lots
cost no call each. The first chunk of
a lot starts from the exact seed, and a chunk whose predecessor touched a
bound starts exactly at that bound, so the walk reproduces sequential
arithmetic except for floating-point rounding of very long unclamped stretches
that cross a chunk border.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotprice.functions.pricing import safe_capacity
from lotprice.operators.sequence import DEFAULT_TARGET_ROWS, MAX_BROADCAST_KEYS, checked_broadcast, row_counts, slice_widths, sliced
from lotprice.session import ship_package


def _differs(columns: list[pa.Array], before: list) -> np.ndarray:
    """Whether each row differs in ``columns`` from the one before it; ``before``
    has the values of the row before the first."""
    differs = np.ones(len(columns[0]), bool)
    differs[0] = [c[0].as_py() for c in columns] != before
    differs[1:] = np.any([pc.fill_null(pc.not_equal(c[1:], c[:-1]), True).to_numpy(zero_copy_only=False)
                          for c in columns], axis=0)
    return differs


def _stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray, list[tuple[int, int, bool]]]]:
    """Each batch of rows sorted by ``k, chunk, ts, rid``, without repeated readings
    and those without a time;
    its steps; and its stretches of one chunk: first row, end, and whether the chunk
    begins there."""
    reading, chunk = [], []
    for batch in batches:
        batch = batch.filter(batch.column("ts").is_valid())
        if not len(batch):
            continue
        columns = [batch.column(name) for name in ("k", "ts", "rid")]
        new = _differs(columns, reading)
        reading = [c[-1].as_py() for c in columns]
        batch = batch.filter(pa.array(new))
        if not len(batch):
            continue
        columns = [batch.column(name) for name in ("k", "chunk")]
        begins = _differs(columns, chunk)
        chunk = [c[-1].as_py() for c in columns]
        firsts = np.union1d([0], np.flatnonzero(begins)).tolist()
        steps = batch.column("step").cast(pa.float64()).fill_null(math.nan).to_numpy(zero_copy_only=False)
        yield batch, steps, [(i, j, bool(begins[i])) for i, j in zip(firsts, [*firsts[1:], len(batch)])]


def _walk(start: float, steps: np.ndarray, floor: float, ceiling: float) -> list[float]:
    """The price after each step. Steps upwards only add up until they meet the
    ceiling, so long stretches of them are summed at once. The first step, which
    may start outside the bounds, and all others are taken one by one."""
    values, prices, price, place = steps.tolist(), [], start, 0
    upwards = []
    if len(values) > 50:
        ends = np.append(np.flatnonzero(~(steps[1:] >= 0)) + 1, len(values))
        begins = np.append(1, ends[:-1] + 1)
        far = ends - begins > 50
        upwards = zip(begins[far].tolist(), ends[far].tolist())
    for begin, end in [*upwards, (len(values), len(values))]:
        for step in values[place:begin]:
            price += step
            if price > ceiling:
                price = ceiling
            elif not price >= floor:  # also where the step is missing (NaN)
                price = floor
            prices.append(price)
        if end > begin:
            prices += np.minimum(np.add.accumulate(np.append(price, steps[begin:end]))[1:], ceiling).tolist()
            price = prices[-1]
        place = end
    return prices


# Model 1: first price, weight of the occupancy ratio, and bounds.
RUNNING_RULE = {"start": 10.0, "alpha": 2.0, "floor": 5.0, "ceiling": 50.0}


def running_price(readings: DataFrame, key: str = "lot_id", ts: str = "ts",
                  rid: str = "reading_id", occupancy: str = "Occupancy",
                  capacity: str = "Capacity", start: float = RUNNING_RULE["start"], alpha: float = RUNNING_RULE["alpha"],
                  floor: float = RUNNING_RULE["floor"], ceiling: float = RUNNING_RULE["ceiling"],
                  target_rows: int = DEFAULT_TARGET_ROWS,
                  starts: DataFrame | None = None, days: DataFrame | None = None,
                  keep: Sequence[str] = ()) -> DataFrame:
    """Price every reading with Model 1.

    ``readings`` need a non-null ``key``; those without ``ts`` are left out, and
    repeated ``rid`` rows are copies and are priced once. ``starts`` optionally gives ``key, price``
    rows to continue from (a live job's last prices); other keys start from
    ``start``. Returns ``key, rid, ts, price, seq`` where ``seq`` is the
    reading's 1-based position in its lot's sequence (within this call), and the
    columns to ``keep``. ``days`` may give the rows per key and day (see ``with_chunks``).
    """
    ship_package(readings.sparkSession)
    step = (F.lit(float(alpha)) * F.col(occupancy) / safe_capacity(capacity)).cast("double")
    base = readings.select(F.col(key).alias("k"), F.col(ts).alias("ts"),
                           F.col(rid).alias("rid"), step.alias("step"), *keep)
    kinds = dict(base.dtypes)
    if days is not None:
        days = days.withColumnRenamed(key, "k")
    widths = slice_widths(base, row_counts(base, "k"), "k", "ts", target_rows, days)
    chunks = sliced(base, widths, "k", "ts").drop("_split")
    # Of the readings of quiet lots, no time is parsed here.
    split = base.join(F.broadcast(widths.where("_split").select("k")), "k", "left_semi")

    def in_order(rows: DataFrame) -> DataFrame:
        return rows.repartition("k", "chunk").sortWithinPartitions("k", "chunk", "ts", "rid")

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The steps of a chunk as one: their sum, and where the lowest and highest start end up.
        schema = pa.schema([("k", pa.string()), ("chunk", pa.int64()), ("n", pa.int64()),
                            ("a", pa.float64()), ("lo", pa.float64()), ("hi", pa.float64())])
        found = []
        for batch, steps, stretches in _stretches(batches):
            for i, j, begins in stretches:
                if begins:
                    found.append([batch.column("k")[i].as_py(), batch.column("chunk")[i].as_py(), 0, 0.0, -math.inf, math.inf])
                last = found[-1]
                last[2:] = [last[2] + j - i, last[3] + float(np.nansum(steps[i:j])),
                            _walk(last[4], steps[i:j], floor, ceiling)[-1], _walk(last[5], steps[i:j], floor, ceiling)[-1]]
        yield pa.RecordBatch.from_pylist([dict(zip(schema.names, row)) for row in found], schema)

    summaries = in_order(sliced(split, widths, "k", "ts").select("k", "chunk", "ts", "rid", "step")).mapInArrow(
        summarise, "k string, chunk bigint, n bigint, a double, lo double, hi double")
    first = F.lit(float(start))
    if starts is not None:
        starts = starts.select(F.col(key).alias("k"), F.col("price").cast("double").alias("x_in"))
        summaries = summaries.join(starts, "k", "left")
        chunks = chunks.join(starts, "k", "left")
        first = F.coalesce("x_in", first)

    def chain(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("chunk")
        x, offset, xs, offsets = float(pdf["x_in"].iloc[0]), 0, [], []
        for a, lo, hi, n in zip(pdf["a"], pdf["lo"], pdf["hi"], pdf["n"]):
            xs.append(x)
            offsets.append(offset)
            x = min(max(x + a, lo), hi)
            offset += int(n)
        return pd.DataFrame({"k": pdf["k"].to_numpy(), "chunk": pdf["chunk"].to_numpy(),
                             "x0": xs, "offset": offsets})

    chunk_starts = summaries.withColumn("x_in", first).groupBy("k").applyInPandas(
        chain, "k string, chunk bigint, x0 double, offset bigint")

    def evaluate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        price, place = 0.0, 0
        for batch, steps, stretches in _stretches(batches):
            prices, places = np.empty(len(batch)), np.empty(len(batch), np.int64)
            x0, offsets = (batch.column(name).to_numpy(zero_copy_only=False) for name in ("x0", "offset"))
            for i, j, begins in stretches:
                if begins:
                    price, place = float(x0[i]), int(offsets[i])
                prices[i:j] = _walk(price, steps[i:j], floor, ceiling)
                places[i:j] = np.arange(place + 1, place + j - i + 1)
                price, place = float(prices[j - 1]), place + j - i
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(name) for name in ("k", "rid", "ts", *keep)), pa.array(prices), pa.array(places)],
                ["k", "rid", "ts", *keep, "price", "seq"])

    started = (chunks.join(checked_broadcast(chunk_starts, MAX_BROADCAST_KEYS), ["k", "chunk"], "left")
               .select("k", "chunk", "ts", "rid", "step", *keep, F.coalesce("x0", first).alias("x0"),
                       F.coalesce("offset", F.lit(0).cast("bigint")).alias("offset")))
    priced = in_order(started).mapInArrow(
        evaluate, ", ".join(["k string, rid bigint, ts timestamp_ntz", *(f"{c} {kinds[c]}" for c in keep), "price double, seq bigint"]))
    return priced.select(F.col("k").alias(key), F.col("rid").alias(rid), F.col("ts").alias(ts),
                         "price", "seq", *keep)
