"""Align the tokens of two tokenizers over the same texts.

Tokens are byte intervals. All intervals of both tokenizers are sorted by start;
with the running maximum of their ends, a group ends where the next start reaches
it. Within a group every pair of overlapping tokens is a link. How often an id
pair is linked in the whole corpus tells which ids correspond.

No token reaches over the start of a space that follows a word. Texts are cut there
into units, and each different unit is encoded and aligned once.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructField, StructType
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from lotprice.llm.storage import few_rows_at_once, stored
from lotprice.llm.text import IS_SPACE, Texts, slices
from lotprice.llm.token_counts import _byte_symbols
from lotprice.session import ship_package

SLICE_BYTES = 1 << 20
BLOCK_BYTES, BLOCKS = 1 << 13, 64  # texts handed to a tokenizer at once
FREQUENT_PAIRS = 1 << 22  # at most so many id pairs are broadcast (24 bytes each)
_SPACE = "▁"


def _first_byte_level(definition: str) -> tuple[Tokenizer, list[bytes]]:
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.encode_special_tokens = True
    values = {symbol: byte for byte, symbol in enumerate(_byte_symbols())}
    return tokenizer, [bytes(values[c] for c in tokenizer.id_to_token(i)) if set(tokenizer.id_to_token(i)) <= values.keys()
                       else b"" for i in range(tokenizer.get_vocab_size())]


def _second_pieces(model: bytes) -> tuple[SentencePieceProcessor, list[bytes]]:
    pieces = SentencePieceProcessor(model_proto=model)

    def raw(i: int) -> bytes:
        if pieces.is_byte(i):
            return bytes([int(pieces.id_to_piece(i)[3:5], 16)])
        return b"" if pieces.is_control(i) or pieces.is_unknown(i) else pieces.id_to_piece(i).replace(_SPACE, " ").encode()

    return pieces, [raw(i) for i in range(pieces.get_piece_size())]


def coalesced(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Group numbers of intervals sorted by start: a group ends where the next
    start reaches the largest end so far."""
    if not len(starts):
        return np.zeros(0, np.int64)
    return np.cumsum(np.append(False, starts[1:] >= np.maximum.accumulate(ends)[:-1]))


def overlaps(a_starts, a_ends, b_starts, b_ends) -> tuple[np.ndarray, np.ndarray]:
    """Every pair of overlapping intervals of two sequences without overlaps of
    their own, as places in both."""
    first = np.searchsorted(b_ends, a_starts, "right")
    count = np.searchsorted(b_starts, a_ends, "left") - first
    a = np.repeat(np.arange(len(a_starts)), count)
    return a, np.arange(len(a)) + np.repeat(first - (np.cumsum(count) - count), count)


class Aligner:
    """Both tokenizers, and the alignment of a slice of texts."""

    def __init__(self, definition: str, model: bytes):
        self.first, self.first_bytes = _first_byte_level(definition)
        self.second, self.second_bytes = _second_pieces(model)
        self.first_sizes = np.array([len(b) for b in self.first_bytes])
        self.second_sizes = np.array([len(b) for b in self.second_bytes])
        self.tables = [(np.frombuffer(b"".join(table), np.uint8), np.cumsum(sizes) - sizes, sizes) for table, sizes in
                       ((self.first_bytes, self.first_sizes), (self.second_bytes, self.second_sizes))]
        # Every id with each of the characters that may follow it.
        most = max(len(self.first_bytes), len(self.second_bytes))
        self.most, self.written = most, [b"%d%c" % (i, after) for after in b",|;\n" for i in range(most)]

    def units(self, texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Bytes of all texts with a space before each, where units start, and
        where texts start."""
        data = np.insert(texts.data, texts.bounds[:-1], 32)
        text_starts = texts.bounds[:-1] + np.arange(len(texts))
        starts = (data == 32) & np.append(False, self._ends_unit(data)[:-1])
        starts[np.append(text_starts[1:], len(data)) - 1] = False  # a lone space would get no token
        starts[text_starts] = True
        return data, np.flatnonzero(starts), text_starts

    @staticmethod
    def _ends_unit(data: np.ndarray) -> np.ndarray:
        """Bytes after which a space starts a new unit: not white space, nor the end
        of a character that may be (white space outside ASCII starts with these)."""
        padded = np.concatenate([np.zeros(2, np.uint8), data])
        before, third = padded[1:-1], padded[:-2]
        return ~(IS_SPACE[data] | ((before == 0xC2) & ((data == 0x85) | (data == 0xA0))) | ((third >= 0xE1) & (third <= 0xE3)))

    def tokens(self, raw: bytes, offsets: np.ndarray, alone: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of both tokenizers for units that follow each other in ``raw``, and
        which units cannot be given back by their tokens (they have none). The
        units from ``alone`` on are encoded one by one."""
        cuts = np.searchsorted(offsets[: alone + 1], np.arange(0, offsets[alone], BLOCK_BYTES))
        edges = np.unique(np.concatenate([cuts, [alone], np.arange(alone, len(offsets))]))
        waiting, found, lost = list(zip(edges[:-1], edges[1:])), {}, np.zeros(len(offsets) - 1, bool)
        while waiting:
            now, waiting = waiting[:BLOCKS], waiting[BLOCKS:]
            blocks = [raw[offsets[a]: offsets[b]] for a, b in now]
            texts = [block.decode() for block in blocks]
            firsts = self.first.encode_batch_fast(texts, add_special_tokens=False)
            seconds = self.second.encode([text[1:] for text in texts], num_threads=1)
            firsts, seconds = ([np.array(ids, np.int64) for ids in side] for side in ((one.ids for one in firsts), seconds))
            same = zip(self._given_back(firsts, blocks, 0), self._given_back(seconds, blocks, 1))
            for (a, b), one, two, fits in zip(now, firsts, seconds, same):
                if all(fits):
                    found[a] = one, two, offsets[a]
                elif b - a == 1:
                    lost[a] = True
                else:
                    waiting += [(k, k + 1) for k in range(a, b)]
        result = []
        for side, sizes in ((0, self.first_sizes), (1, self.second_sizes)):
            parts = [(found[a][side], found[a][2]) for a in sorted(found)]
            ids = np.concatenate([p for p, _ in parts]) if parts else np.zeros(0, np.int64)
            starts = [at + np.cumsum(sizes[p]) - sizes[p] for p, at in parts]
            result.append((ids, np.concatenate(starts) if starts else ids, sizes[ids]))
        return result[0], result[1], lost

    def _given_back(self, ids: list[np.ndarray], blocks: list[bytes], side: int) -> list[bool]:
        """Whether the tokens' bytes are those of each block."""
        letters, firsts, sizes = self.tables[side]

        def raw(tokens: np.ndarray) -> bytes:
            size = sizes[tokens]
            return letters[np.repeat(firsts[tokens] - np.cumsum(size) + size, size) + np.arange(size.sum())].tobytes()

        return [raw(tokens) == block for tokens, block in zip(ids, blocks)]

    def align(self, texts: Texts) -> dict[str, np.ndarray | list]:
        """Per text its counts and the digest of its groups; per different unit its
        links, and the units of each text."""
        data, starts, text_starts = self.units(texts)
        units = pa.Array.from_buffers(pa.binary(), len(starts), [
            None, pa.py_buffer(np.append(starts, len(data)).astype(np.int32)), pa.py_buffer(data)]).dictionary_encode()
        kinds, places = units.dictionary, np.asarray(units.indices)
        last = np.frombuffer(kinds.buffers()[1], np.int32)[1: len(kinds) + 1] - 1
        ends_unit = self._ends_unit(np.frombuffer(kinds.buffers()[2], np.uint8))[last]
        order = np.argsort(~ends_unit, kind="stable")  # units that would run into the next one come last
        kinds = kinds.take(pa.array(order))
        places = np.argsort(order)[places]
        offsets = np.frombuffer(kinds.buffers()[1], np.int32)[: len(kinds) + 1].astype(np.int64)
        (a, a_start, a_size), (b, b_start, b_size), lost = self.tokens(
            kinds.buffers()[2].to_pybytes(), offsets, int(ends_unit.sum()))

        def unit_of(start: np.ndarray) -> np.ndarray:
            return np.searchsorted(offsets, start, "right") - 1

        start = np.concatenate([a_start, b_start])
        side = np.repeat([0, 1], [len(a), len(b)])
        order = np.lexsort((side, start))
        group = np.empty(len(start), np.int64)
        group[order] = coalesced(start[order], (start + np.concatenate([a_size, b_size]))[order])
        group_unit = unit_of(start[order][np.append(True, np.diff(group[order]) > 0)]) if len(start) else start
        left, right = overlaps(a_start, a_start + a_size, b_start, b_start + b_size)
        link_unit = unit_of(a_start[left])

        # Groups written as text: ids in order, first tokenizer before second.
        order = np.lexsort((start, side, group))
        ends = np.append(np.diff(2 * group[order] + side[order]) > 0, True) if len(order) else np.zeros(0, bool)
        after = np.where(ends, 1 + side[order], 0)
        unit_ends = np.append(np.diff(group_unit) > 0, True)[group[order]] if len(order) else ends
        after[ends & (side[order] == 1) & unit_ends] = 3
        written = b"".join(map(self.written.__getitem__, (after * self.most + np.concatenate([a, b])[order]).tolist()))
        groups = np.full(len(kinds), b"", object)
        groups[np.unique(group_unit)] = written.split(b"\n")[:-1]

        bounds = np.append(np.searchsorted(starts, text_starts), len(starts))
        empty = np.diff(texts.bounds) == 0
        valid = ~empty & (np.diff(np.append(0, np.cumsum(lost[places]))[bounds]) == 0)
        use = np.repeat(valid, np.diff(bounds))
        result = {}
        for name, unit in (("n_a", unit_of(a_start)), ("n_b", unit_of(b_start)), ("n_groups", group_unit), ("n_links", link_unit)):
            total = np.append(0, np.cumsum(np.bincount(unit, minlength=len(kinds))[places]))
            result[name] = np.where(valid, np.diff(total[bounds]), 0)
        texts_of = groups[places].tolist()
        result["groups_sha256"] = [hashlib.sha256(b";".join(texts_of[x:y])).hexdigest() if ok else ""
                                   for ok, x, y in zip(valid.tolist(), bounds.tolist(), bounds[1:].tolist())]
        result["n_units"] = np.where(valid, np.diff(bounds), 0)
        result["units"] = places[use].astype(np.int32)
        result["unit_links"] = np.bincount(link_unit, minlength=len(kinds)).astype(np.int32)
        result["links"] = (a[left] << 32) | b[right]
        return result


@lru_cache(maxsize=1)
def _aligner(definition: str, model: bytes) -> Aligner:
    return Aligner(definition, model)


def _lists(columns: list) -> list[pa.Array]:
    """Each column as the only value of a list column."""
    arrays = [c if isinstance(c, pa.Array) else pa.array(c) for c in columns]
    return [pa.ListArray.from_arrays(pa.array([0, len(c)], pa.int32()), c) for c in arrays]


def _aligned_slices(docs: DataFrame, byte_level_file: str, piece_file: str) -> DataFrame:
    """One row per slice of documents: lists of what ``Aligner.align`` returns."""
    context = docs.sparkSession.sparkContext
    with open(byte_level_file, encoding="utf-8") as one, open(piece_file, "rb") as two:
        files = context.broadcast((one.read(), two.read()))  # a few MB, whatever the corpus
    counts = ["n_a", "n_b", "n_groups", "n_links", "n_units"]
    kinds = {"row": LongType(), "doc_id": docs.schema["doc_id"].dataType, **{c: LongType() for c in counts},
             "groups_sha256": StringType(), "units": IntegerType(), "unit_links": IntegerType(), "links": LongType()}

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, row = _aligner(*files.value), TaskContext.get().partitionId() << 40
        for batch in batches:
            at = 0
            for texts in slices(batch.column("text"), SLICE_BYTES, 1 << 20):
                found = aligner.align(texts)
                found["row"] = np.arange(row, row + len(texts))
                found["doc_id"] = batch.column("doc_id").slice(at, len(texts))
                row, at = row + len(texts), at + len(texts)
                yield pa.RecordBatch.from_arrays(_lists([found[name] for name in kinds]), list(kinds))

    schema = StructType([StructField(name, ArrayType(kind)) for name, kind in kinds.items()])
    return docs.select("doc_id", "text").mapInArrow(align, schema)


def _numpy(batch: pa.RecordBatch, row: int, *names: str) -> list[np.ndarray]:
    return [batch.column(name)[row].values.to_numpy(zero_copy_only=False) for name in names]


def _pair_counts(aligned: DataFrame) -> DataFrame:
    """``pair`` (both ids in one number), ``count`` of its links in the corpus, and
    ``best``: whether no other pair with the same second id has more."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                units, unit_links, links = _numpy(batch, row, "units", "unit_links", "links")
                pairs, at = np.unique(links, return_inverse=True)
                times = np.bincount(units, minlength=len(unit_links))
                total = np.bincount(at, np.repeat(times, unit_links), len(pairs)).astype(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(pairs[total > 0]), pa.array(total[total > 0])], ["pair", "count"])

    counts = (aligned.select("units", "unit_links", "links").mapInArrow(count, "pair long, count long")
              .groupBy("pair").agg(F.sum("count").alias("count")))
    with few_rows_at_once(aligned.sparkSession, 4):
        counts = stored(counts.withColumn("b", F.col("pair").bitwiseAND(F.lit(0xFFFFFFFF))), "token-pairs")
    top = counts.groupBy("b").agg(F.max("count").alias("top"))
    return counts.join(top, "b").select("pair", "count", (F.col("count") == F.col("top")).alias("best"))


def align_tokens(docs: DataFrame, byte_level_file: str, piece_file: str) -> DataFrame:
    """Align two tokenizers over whole texts: A, a byte-level vocabulary for the
    tokenizers library, and B, a sentencepiece model with byte fallback.

    Both read the text with one space before it. Returns per row of ``docs``
    (doc_id, text): ``doc_id``; ``n_a`` and ``n_b`` tokens; ``n_groups``, cut where
    tokens of both end; ``n_links``, pairs of overlapping tokens; ``n_best``, links
    whose id pair is the most frequent one of its B id in the corpus (ties
    included); ``count_sum``, the corpus-wide counts of its links' pairs added up;
    and ``groups_sha256``, the digest of its groups written as ``a1,a2|b1;a3|b2``.

    Null and empty texts, and texts that their tokens don't give back (such as
    those with the character U+2581), have no tokens: all numbers are 0 and the
    digest is empty. Rows that repeat an id, or have none, each count.
    """
    spark = docs.sparkSession
    ship_package(spark)
    aligned = stored(_aligned_slices(docs, byte_level_file, piece_file), "aligned-tokens")
    pairs = stored(_pair_counts(aligned), "token-pair-counts")
    # Pairs with at least this share of all links: no more than FREQUENT_PAIRS exist.
    total = pairs.agg(F.sum("count")).first()[0] or 0
    least = -(-total // FREQUENT_PAIRS)
    frequent = pairs.where(F.col("count") >= least).toArrow().sort_by("pair")
    known = spark.sparkContext.broadcast(tuple(frequent.column(c).to_numpy() for c in ("pair", "count", "best")))
    numbers = ["n_a", "n_b", "n_groups", "n_links"]
    key = aligned.schema["doc_id"].dataType.elementType
    schema = StructType([StructField("row", LongType()), StructField("doc_id", key), *(StructField(n, LongType()) for n in numbers),
                         StructField("groups_sha256", StringType()), StructField("n_best", LongType()),
                         StructField("count_sum", LongType()), StructField("rare", ArrayType(LongType()))])

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair, count, best = known.value
        for batch in batches:
            for row in range(len(batch)):
                n_units, units, unit_links, links = _numpy(batch, row, "n_units", "units", "unit_links", "links")
                at = np.minimum(np.searchsorted(pair, links), max(len(pair) - 1, 0))
                is_known = pair[at] == links if len(pair) else np.zeros(len(links), bool)
                link_bounds = np.append(0, np.cumsum(unit_links))
                text_bounds = np.append(0, np.cumsum(n_units))

                def of_texts(values: np.ndarray) -> np.ndarray:
                    own = np.diff(np.append(0, np.cumsum(values))[link_bounds])
                    return np.diff(np.append(0, np.cumsum(own[units]))[text_bounds])

                sums = [of_texts(np.where(is_known, values[at], 0).astype(np.int64)) if len(pair) else 0 * n_units
                        for values in (best, count)]
                # The links with rare pairs, for each text.
                rare = links[~is_known]
                of_unit = np.diff(np.append(0, np.cumsum(~is_known))[link_bounds])
                first = (np.cumsum(of_unit) - of_unit)[units]
                own = of_unit[units]
                before = np.append(0, np.cumsum(own))
                rare = rare[np.repeat(first - before[:-1], own) + np.arange(before[-1])]
                rare = pa.ListArray.from_arrays(pa.array(before[text_bounds], pa.int32()), pa.array(rare, pa.int64()))
                kept = [batch.column(name)[row].values for name in ("row", "doc_id", *numbers, "groups_sha256")]
                yield pa.RecordBatch.from_arrays([*kept, *map(pa.array, sums), rare], schema.names)

    rows = aligned.select("row", "doc_id", *numbers, "groups_sha256", "n_units", "units", "unit_links", "links")
    with few_rows_at_once(spark, 4):
        rows = stored(rows.mapInArrow(add_up, schema), "token-links")
    rest = (rows.select("row", F.explode("rare").alias("pair")).join(pairs, "pair").groupBy("row")
            .agg(F.sum("count").alias("rare_sum"), F.count_if("best").alias("rare_best")))
    return (rows.drop("rare").join(rest, "row", "left")
            .select("doc_id", *numbers, (F.col("n_best") + F.coalesce("rare_best", F.lit(0))).alias("n_best"),
                    (F.col("count_sum") + F.coalesce("rare_sum", F.lit(0))).alias("count_sum"), "groups_sha256"))
