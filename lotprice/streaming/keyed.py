"""Stateful steps of the live jobs, kept in Spark's own state store.

A feed is read in the order of ``received_at``. Whether a reading is late depends
on the largest event time received strictly before it, whatever its lot. So
readings are dealt over a fixed number of shards, and every shard also gets the
*ticks* of the feed: the moments at which the largest event time grew. Each shard
then judges its readings on its own, one by one, however the feed is cut into
micro-batches.

Ticks travel packed: a shard gets one row with all ticks of an Arrow batch, 16 bytes
each. There is at most one tick per grain of event time (a second, a quarter hour, a
day) and batch, however many readings come. The shard's readings of the batch travel in
the same row, as an Arrow table: row by row, Spark would make Python objects of each.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor
from pyspark.sql.types import BooleanType, LongType, StructField, StructType, TimestampType

import lotprice
from lotprice.functions.times import epoch_seconds
from lotprice.operators.running import RUNNING_RULE, _walk
from lotprice.session import ship_package

# A task works through one shard at a time, so more shards need less memory.
SHARDS = 32
# Micro-batches may overlap in arrival time by so much.
OVERLAP = "1 minute"
_NEVER = -(2**62)
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _pack(table: pd.DataFrame | pa.RecordBatch) -> bytes:
    batch = table if isinstance(table, pa.RecordBatch) else pa.RecordBatch.from_pandas(table, preserve_index=False)
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, batch.schema) as writer:
        writer.write_batch(batch)
    return sink.getvalue().to_pybytes()


def _unpack(data: bytes) -> pd.DataFrame:
    return pa.ipc.open_stream(data).read_pandas()


def sharded(readings: DataFrame, by: Column | str, grain: int, shards: int = SHARDS,
            columns: Sequence[str] | None = None, packed: bool = False) -> DataFrame:
    """Streaming ``readings`` with their ``shard`` (by a hash of ``by``), and the
    feed's ticks in every shard. Of other columns only ``columns`` are kept, if given.

    ``readings`` need ``ts`` and ``received_at``; their rows with a null
    ``reading_id`` only tell that the feed has come to its end. Adds ``event``
    (``ts`` in seconds), ``at`` (``received_at`` in microseconds), ``last`` and
    ``tick``: pairs of arrival and largest event time as whole numbers, null for
    readings. Event times of ticks are rounded down to ``grain`` seconds.

    ``packed`` puts a shard's readings of an Arrow batch into the row of its ticks, as
    ``readings``.
    """
    ship_package(readings.sparkSession)
    if columns is not None:
        readings = readings.select(*dict.fromkeys(["reading_id", "ts", "received_at", *columns]))
    rows = readings.withColumns({
        "event": epoch_seconds("ts"), "at": F.unix_micros("received_at"), "last": F.col("reading_id").isNull(),
        "tick": F.lit(None).cast("binary"), "shard": F.pmod(F.xxhash64(by), F.lit(shards))}).drop("ts")
    schema = StructType([StructField(f.name, f.dataType) for f in rows.schema])

    def with_ticks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pc.invert(batch.column("last")))
            if not len(batch):
                continue
            at = batch.column("at").to_numpy()
            order = np.argsort(at, kind="stable")
            event = batch.column("event").fill_null(_NEVER).to_numpy()
            latest = np.maximum.accumulate(np.where(event == _NEVER, _NEVER, event // grain * grain)[order])
            grows = np.append(True, latest[1:] > latest[:-1])
            grows[-1] = True
            ticks = np.stack([at[order][grows], latest[grows]], axis=1).astype(np.int64).tobytes()
            values = {"received_at": batch.column("received_at")[int(order[-1])], "tick": ticks,
                      "last": pc.any(batch.column("last"))}
            columns = []
            for field in batch.schema:
                if field.name == "shard":
                    columns.append(pa.array(np.arange(shards), field.type))
                elif field.name in values:
                    columns.append(pa.repeat(pa.scalar(values[field.name], field.type), shards))
                else:  # a null would turn whole numbers into floats
                    columns.append(pa.array(np.zeros(shards, np.int64)) if pa.types.is_int64(field.type)
                                   else pa.nulls(shards, field.type))
            yield pa.RecordBatch.from_arrays(columns, schema=batch.schema)

    def with_readings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in with_ticks(batches):
            if batch.column("tick").null_count == len(batch):  # the readings come before their ticks
                readings = batch
                continue
            own = readings.column("shard").to_numpy()
            order = np.argsort(own, kind="stable")
            bounds = np.searchsorted(own[order], np.arange(shards + 1)).tolist()
            readings = readings.select([c for c in readings.schema.names if c not in ("shard", "last", "tick")]).take(pa.array(order))
            tables = [_pack(readings.slice(i, j - i)) for i, j in zip(bounds, bounds[1:])]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("shard", "received_at", "last", "tick")), pa.array(tables, pa.binary())],
                                             ["shard", "received_at", "last", "tick", "readings"])

    if packed:
        rows = rows.mapInArrow(with_readings, "shard long, received_at timestamp, last boolean, tick binary, readings binary")
    else:
        rows = rows.mapInArrow(with_ticks, schema)
    return rows.withWatermark("received_at", OVERLAP)


class _Shard(StatefulProcessor):
    """Reads a shard's part of a micro-batch and follows the feed's clock."""

    def init(self, handle) -> None:
        # Largest event time before the latest arrival, that arrival, and the
        # largest event time so far.
        self.clock = handle.getValueState("clock", "before long, at long, latest long")
        self.seen = handle.getMapState("seen", "until long", "ids binary")

    def close(self) -> None:
        pass

    def read(self, rows: Iterator[pd.DataFrame]) -> tuple[pd.DataFrame, int, bool]:
        """The readings in order of arrival, each with the largest event time
        received ``before`` it; the event time before the latest arrival; and
        whether the feed has ended."""
        ticks, readings, ended = [], [], False
        for part in rows:
            ticks.extend(part["tick"])
            ended |= bool(part["last"].any())
            readings.extend(pa.ipc.open_stream(table).read_all() for table in part["readings"])
        readings = pa.concat_tables(readings).to_pandas().sort_values("at", kind="stable", ignore_index=True)
        before, at, latest = self.clock.get() if self.clock.exists() else (_NEVER, _NEVER, _NEVER)
        moments, events = np.frombuffer(b"".join(ticks), np.int64).reshape(-1, 2).T
        moments, events = np.append(at, moments), np.append(latest, events)
        order = np.argsort(moments, kind="stable")
        moments, largest = moments[order], np.maximum.accumulate(events[order])

        def earlier(times: np.ndarray) -> np.ndarray:
            place = np.searchsorted(moments, times, "left")
            return np.maximum(np.append(_NEVER, largest)[place], before)

        readings = readings.assign(before=earlier(readings["at"].to_numpy(np.int64)))
        before = int(earlier(moments[-1:])[0])
        self.clock.update((before, int(moments[-1]), int(largest[-1])))
        return readings, before, ended

    def first_deliveries(self, readings: pd.DataFrame, until: np.ndarray) -> pd.DataFrame:
        """Readings that were not delivered before. Their ids are remembered under
        ``until``, which is the same for every delivery of a reading."""
        readings = readings.assign(until=until).drop_duplicates("reading_id")
        new = np.ones(len(readings), bool)
        ids = readings["reading_id"].to_numpy(np.int64)
        for moment, places in readings.groupby("until").indices.items():
            key = (int(moment),)
            known = np.frombuffer(self.seen.getValue(key)[0], np.int64) if self.seen.containsKey(key) else ids[:0]
            new[places] = ~np.isin(ids[places], known)
            added = ids[places][new[places]]
            if len(added):
                self.seen.updateValue(key, (np.concatenate([known, added]).tobytes(),))
        return readings[new]


def _started(readings: DataFrame, processor: StatefulProcessor, schema: str, event_time: str = "") -> DataFrame:
    # Keyed state of this kind needs the RocksDB store.
    readings.sparkSession.conf.set("spark.sql.streaming.stateStore.providerClass", _ROCKSDB)
    # Spark also sets the processor up in a Python process of the driver that does
    # not see files added with addPyFile, so its code travels with it.
    cloudpickle.register_pickle_by_value(lotprice)
    try:
        return readings.groupBy("shard").transformWithStateInPandas(
            processor, schema, "Append", "EventTime", eventTimeColumnName=event_time)
    finally:
        cloudpickle.unregister_pickle_by_value(lotprice)


def _wall_clock(seconds: np.ndarray) -> pd.Series:
    return pd.Series(np.asarray(seconds, np.int64)).astype("datetime64[s]").astype("datetime64[us]")


class _FirstDeliveries(_Shard):
    def __init__(self, columns: Sequence[str]):
        self.columns = list(columns)

    def handleInputRows(self, key, rows, timerValues):  # noqa: N802 (name set by Spark)
        readings, _, _ = self.read(rows)
        # Ids are kept for ever, in one entry for each day of event time.
        day = readings["event"].fillna(_NEVER).to_numpy(np.int64) // 86400
        yield self.first_deliveries(readings, day)[self.columns]


def first_deliveries(readings: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Each reading of the stream once, at its first arrival. The state holds the
    ids of all readings (8 bytes each)."""
    columns = [f for f in readings.schema if f.name != "ts"]
    schema = StructType([StructField(f.name, f.dataType) for f in columns])
    return _started(sharded(readings, "reading_id", 86400, shards, packed=True), _FirstDeliveries(schema.names), schema)


class _LateReadings(_Shard):
    def handleInputRows(self, key, rows, timerValues):  # noqa: N802
        readings, _, _ = self.read(rows)
        day_end = (readings["event"].to_numpy(np.int64) // 86400 + 1) * 86400
        found = self.first_deliveries(readings, day_end)
        found = found[found["until"] <= found["before"]]
        yield pd.DataFrame({
            "reading_id": found["reading_id"], "lot_id": found["lot_id"], "ts": _wall_clock(found["event"]).to_numpy(),
            "received_at": found["received_at"], "watermark": _wall_clock(found["before"]).to_numpy(),
            "lateness_seconds": found["before"] - found["event"]})


def late_readings(readings: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Readings whose day had closed when they first arrived."""
    return _started(sharded(readings, "reading_id", 1, shards, ["lot_id"], packed=True), _LateReadings(),
                    "reading_id long, lot_id string, ts timestamp_ntz, received_at timestamp, watermark timestamp_ntz, "
                    "lateness_seconds long")


class _Windows(_Shard):
    def __init__(self, size: int, slide: int, keys: Sequence[str], aggregates: dict[str, tuple[str, str]], in_time_order: bool):
        self.size, self.slide, self.keys = size, slide, list(keys)
        self.sources = {name: source for name, (source, _) in aggregates.items()}
        self.how = {name: how for name, (_, how) in aggregates.items()}
        self.in_time_order = in_time_order

    def init(self, handle) -> None:
        super().init(handle)
        self.open = handle.getValueState("open", "windows binary")
        # Readings of open windows. One value: each call to the store takes its time.
        self.counted = handle.getValueState("counted", "readings binary")

    def handleInputRows(self, key, rows, timerValues):  # noqa: N802
        readings, closed, _ = self.read(rows)
        if self.in_time_order:
            closed = self.clock.get()[2]
        last_end = readings["event"].to_numpy(np.int64) // self.slide * self.slide + self.size
        in_time = last_end > readings["before"].to_numpy(np.int64)
        readings = readings[in_time].assign(until=last_end[in_time]).drop_duplicates("reading_id")
        counted = readings[["reading_id", "until"]]
        if self.counted.exists():
            known = _unpack(self.counted.get()[0])
            readings = readings[~readings["reading_id"].isin(known["reading_id"])]
            counted = pd.concat([known, readings[["reading_id", "until"]]])
        self.counted.update((_pack(counted[counted["until"] > closed]),))
        parts = [_unpack(self.open.get()[0])] if self.open.exists() else []
        for back in range(0, self.size, self.slide):
            end = readings["until"] - back
            counts = end > readings["before"]
            parts.append(pd.DataFrame({**{k: readings.loc[counts, k] for k in self.keys}, "end": end[counts],
                                       **{name: readings.loc[counts, source] for name, source in self.sources.items()}}))
        windows = pd.concat([p for p in parts if len(p)] or parts[:1]).groupby([*self.keys, "end"], as_index=False).agg(self.how)
        done = windows["end"] <= closed
        self.open.update((_pack(windows[~done]),))
        emitted = pd.Timestamp(max(timerValues.getCurrentWatermarkInMs(), 0) + 1, unit="ms", tz="UTC")
        yield windows[done].assign(emitted=emitted)


def closed_windows(readings: DataFrame, size: int, slide: int, keys: Sequence[str], aggregates: dict[str, tuple[str, str]],
                   in_time_order: bool = False, shards: int = SHARDS) -> DataFrame:
    """Aggregates of event-time windows, each emitted once, when it has closed.

    Windows are ``size`` seconds long and start every ``slide`` seconds. A
    reading counts, at its first delivery, in those of its windows that were open
    when it arrived. ``aggregates`` maps names to (numeric column, ``"max"``,
    ``"min"`` or ``"sum"``). Returns ``keys``, ``end`` (seconds) and the aggregates.

    A window closes once a reading at or after its end has come, and another after
    that one: more readings of the same moment may follow in the next micro-batch.
    A feed ``in_time_order`` of its events needs no such wait. Shards keep open
    windows and the ids of their readings; a second step adds up their parts.
    """
    kinds = dict(readings.dtypes)
    columns = [*(f"{k} {kinds[k]}" for k in keys), "end long",
               *(f"{name} {kinds[source]}" for name, (source, _) in aggregates.items()), "emitted timestamp"]
    needed = [*keys, *(source for source, _ in aggregates.values())]
    parts = _started(sharded(readings, "reading_id", min(size, slide), shards, needed, packed=True),
                     _Windows(size, slide, keys, aggregates, in_time_order), ", ".join(columns), "emitted")
    add = {"max": F.max, "min": F.min, "sum": F.sum}
    return (parts.groupBy("emitted", *keys, "end").agg(*(add[how](name).alias(name) for name, (_, how) in aggregates.items()))
            .drop("emitted"))


class _RunningPrices(_Shard):
    def __init__(self, delay: int):
        self.delay = delay

    def init(self, handle) -> None:
        super().init(handle)
        self.waiting = handle.getValueState("waiting", "readings binary")
        self.prices = handle.getValueState("prices", "lots binary")

    def handleInputRows(self, key, rows, timerValues):  # noqa: N802
        readings, settled, ended = self.read(rows)
        readings = readings[readings["event"] >= readings["before"] - self.delay]
        columns = ["reading_id", "lot_id", "event", "step"]
        waiting = readings[columns].assign(priced=False)
        if self.waiting.exists():  # a reading that is delivered again in time still waits here
            waiting = pd.concat([_unpack(self.waiting.get()[0]), waiting])
        waiting = waiting.drop_duplicates("reading_id").sort_values(["lot_id", "event", "reading_id"])
        # At the end of the feed, readings exactly at the watermark need not wait for others.
        limit = (self.clock.get()[2] + 1 if ended else settled) - self.delay
        ready = (waiting["event"] < limit) & ~waiting["priced"]
        due = waiting[ready]
        prices = np.empty(len(due))
        last = dict(_unpack(self.prices.get()[0]).itertuples(index=False, name=None)) if self.prices.exists() else {}
        for lot, places in due.groupby("lot_id", sort=False).indices.items():
            start = last.get(lot, RUNNING_RULE["start"])
            prices[places] = _walk(start, due["step"].to_numpy(float)[places], RUNNING_RULE["floor"], RUNNING_RULE["ceiling"])
            last[lot] = float(prices[places[-1]])
        self.prices.update((_pack(pd.DataFrame({"lot_id": list(last), "price": list(last.values())})),))
        waiting["priced"] |= ready
        self.waiting.update((_pack(waiting[waiting["event"] >= settled - self.delay]),))
        yield pd.DataFrame({"reading_id": due["reading_id"].to_numpy(), "lot_id": due["lot_id"].to_numpy(),
                            "ts": _wall_clock(due["event"]).to_numpy(), "price": prices})


def running_prices(readings: DataFrame, delay: int = 600, shards: int = SHARDS) -> DataFrame:
    """Model 1 on the stream: each lot's readings priced in the order of (ts,
    reading_id), once no earlier one can come.

    A reading more than ``delay`` seconds behind the largest event time received
    before it is left out. ``readings`` need ``lot_id`` and ``step``, the change of
    price (null sets the floor price). The last price of a lot is kept for ever.
    """
    return _started(sharded(readings, "lot_id", 1, shards, ["lot_id", "step"], packed=True), _RunningPrices(delay),
                    "reading_id long, lot_id string, ts timestamp_ntz, price double")


class _Status(_Shard):
    def __init__(self, columns: Sequence[str]):
        self.columns = list(columns)

    def init(self, handle) -> None:
        super().init(handle)
        self.board = handle.getValueState("board", "lots binary")

    def handleInputRows(self, key, rows, timerValues):  # noqa: N802
        readings, _, _ = self.read(rows)
        found = self.first_deliveries(readings, readings["event"].to_numpy(np.int64) // 86400)
        board = found[self.columns].assign(readings=1)
        if self.board.exists():
            board = pd.concat([_unpack(self.board.get()[0]), board])
        changed = set(found["lot_id"])
        counts = board.groupby("lot_id")["readings"].sum()
        board = board.sort_values(["event", "reading_id"]).drop_duplicates("lot_id", keep="last")
        board["readings"] = board["lot_id"].map(counts)
        self.board.update((_pack(board),))
        board = board[board["lot_id"].isin(changed)]
        yield board.assign(ts=_wall_clock(board["event"]).to_numpy()).drop(columns="event")


def lot_status(readings: DataFrame, columns: Sequence[str], shards: int = SHARDS) -> DataFrame:
    """Each lot's latest reading by (ts, reading_id) and the number of its
    ``readings``, whenever they change."""
    kinds = dict(readings.dtypes)
    kept = ["lot_id", "reading_id", *columns]
    schema = ", ".join([*(f"{c} {kinds[c]}" for c in kept), "readings long", "ts timestamp_ntz"])
    return _started(sharded(readings, "lot_id", 86400, shards, kept, packed=True), _Status([*kept, "event"]), schema)
