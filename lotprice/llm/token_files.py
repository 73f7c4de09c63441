"""Write token ids of all documents to files that allow access to any token.

Ids are stored as directly addressable codes. Level 0 holds the lowest byte of
every id. A bitmap marks the ids that go on in the next level, which holds their
next byte, and so on; most ids of frequent words end after one byte. A directory
of set bits before every 512th place leads from a token to its next byte without
decoding its neighbours.
"""

from __future__ import annotations

import json
import struct
import unicodedata
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (ArrayType, BinaryType, IntegerType, LongType, StructField, StructType)
from pyspark.sql.window import Window
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import WhitespaceSplit

from lotprice.llm.text import IS_SPACE, Texts, slices
from lotprice.llm.token_counts import _byte_symbols
from lotprice.session import ship_package

SHARD_TOKENS = 1 << 20
SLICE_BYTES = 1 << 22
REMEMBERED_PIECES = 500_000  # different pieces of words in a Python worker
_BLOCK = 512  # tokens for one entry of a directory
_WORD_END = np.uint32(0xFFFFFFFF)  # no id


def encode_ids(ids: np.ndarray) -> bytes:
    """Ids (below 2**32) as directly addressable codes."""
    rest = np.asarray(ids, np.uint32)
    levels = []
    while len(rest) or not levels:
        goes_on = rest > 255
        in_block = np.add.reduceat(goes_on, np.arange(0, len(rest), _BLOCK), dtype=np.uint32) if len(rest) else rest
        levels.append(struct.pack("<Q", len(rest)) + rest.astype(np.uint8).tobytes()
                      + np.packbits(goes_on, bitorder="little").tobytes()
                      + (np.cumsum(in_block) - in_block).astype("<u4").tobytes())
        rest = rest[goes_on] >> np.uint32(8)
    return b"".join(levels)


class CodedIds:
    """Ids inside the bytes made by ``encode_ids``."""

    def __init__(self, data: bytes):
        self.levels = []
        at = 0
        while at < len(data):
            size = struct.unpack_from("<Q", data, at)[0]
            chunks = np.frombuffer(data, np.uint8, size, at + 8)
            bits = np.frombuffer(data, np.uint8, -(-size // 8), at + 8 + size)
            directory = np.frombuffer(data, "<u4", -(-size // _BLOCK), at + 8 + size + len(bits))
            self.levels.append((chunks, bits, directory))
            at += 8 + size + len(bits) + 4 * len(directory)

    def __len__(self) -> int:
        return len(self.levels[0][0])

    def __getitem__(self, place: int) -> int:
        if not 0 <= place < len(self):
            raise IndexError(place)
        return int(self.span(place, place + 1)[0])

    def span(self, start: int, end: int) -> np.ndarray:
        """The ids from ``start`` up to ``end``, reading only their own codes."""
        ids = np.zeros(end - start, np.uint32)
        alive = slice(None)
        for level, (chunks, bits, directory) in enumerate(self.levels):
            if start == end:
                break
            ids[alive] |= chunks[start:end].astype(np.uint32) << np.uint32(8 * level)
            first = start // 8
            own = np.unpackbits(bits[first: -(-end // 8)], bitorder="little")[start - 8 * first: end - 8 * first]
            alive = np.flatnonzero(own) if level == 0 else alive[own.view(bool)]
            start = self._set_before(start, bits, directory)
            end = start + len(alive)
        return ids

    @staticmethod
    def _set_before(place: int, bits: np.ndarray, directory: np.ndarray) -> int:
        block = place // _BLOCK
        if block == len(directory):  # past the last token
            block -= 1
        inside = int.from_bytes(bits[block * _BLOCK // 8: -(-place // 8)].tobytes(), "little")
        return int(directory[block]) + (inside & ((1 << (place - block * _BLOCK)) - 1)).bit_count()


class WordIds:
    """Token ids of texts under a vocabulary that drops white space.

    The ids of a text are then those of its words, so each different word is
    encoded once: words are normalised and cut into pieces as the vocabulary file
    says, and the library's model turns the new pieces into ids, all in one call.
    """

    def __init__(self, definition: str):
        self.library = Tokenizer.from_str(definition)
        spec = json.loads(definition)
        pattern = next(p["pattern"]["Regex"] for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.cut = regex.compile(pattern.replace(r"\s", r"\p{White_Space}") + r"|\n").findall
        self.added = [t["content"].encode() for t in spec["added_tokens"]]
        self.symbols = dict(enumerate(_byte_symbols()))
        self.model = Tokenizer(self.library.model)
        self.model.pre_tokenizer = WhitespaceSplit()
        suffix = spec["model"]["end_of_word_suffix"]
        self.ends_piece = np.zeros(self.library.get_vocab_size(), bool)
        self.ends_piece[[i for token, i in spec["model"]["vocab"].items() if token.endswith(suffix)]] = True
        self.pieces: dict[str, bytes] = {}

    def _learn(self, pieces: list[str]) -> None:
        """Remember the ids of new pieces of words."""
        symbols = [p if p.isascii() and p.isprintable() else p.encode().decode("latin-1").translate(self.symbols)
                   for p in pieces]
        ids = np.array(self.model.encode_batch_fast([" ".join(symbols)], add_special_tokens=False)[0].ids, "<u4")
        raw = ids.tobytes()
        ends = (4 * np.flatnonzero(self.ends_piece[ids]) + 4).tolist()
        self.pieces.update(zip(pieces, (raw[a:b] for a, b in zip([0, *ends], ends))))

    def _lines(self, lines: bytes) -> np.ndarray:
        """The ids of words that end with a line feed each, every word's ids
        followed by a marker."""
        for added in self.added:
            if added in lines:  # the library finds the strings of special tokens
                found = [np.append(np.array(self.library.encode(word.decode(), add_special_tokens=False).ids, "<u4"), _WORD_END)
                         if added in word else self._lines(word + b"\n") for word in lines.split(b"\n")[:-1]]
                return np.concatenate(found)
        text = lines.decode()
        if not text.isascii():
            text = unicodedata.normalize("NFC", text).replace("Σ", "σ")
        pieces = self.cut(text.lower())
        if len(self.pieces) > REMEMBERED_PIECES:
            self.pieces.clear()
        self.pieces["\n"] = _WORD_END.tobytes()
        new = set(pieces) - self.pieces.keys()
        if new:
            self._learn(list(new))
        return np.frombuffer(b"".join(map(self.pieces.__getitem__, pieces)), "<u4")

    def encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, one after the other, and how many each has."""
        starts, ends, firsts = texts.words()
        if not len(starts):
            return np.zeros(0, np.uint32), np.zeros(len(texts), np.int64)
        words = dictionary_of(texts.data[~IS_SPACE[texts.data]], ends - starts)
        offsets, letters = (np.frombuffer(b, t) for b, t in zip(words.dictionary.buffers()[1:], (np.int32, np.uint8)))
        offsets = offsets[: len(words.dictionary) + 1]
        found = self._lines(np.insert(letters[: offsets[-1]], offsets[1:], 10).tobytes())
        marks = np.flatnonzero(found == _WORD_END)
        first = np.append(0, marks[:-1] + 1)
        places = np.asarray(words.indices)
        sizes = (marks - first)[places]
        after = np.zeros(len(sizes) + 1, np.int64)
        np.cumsum(sizes, out=after[1:])
        ids = found[np.repeat(first[places] - after[:-1], sizes) + np.arange(after[-1])]
        return ids, np.diff(after[firsts])


def dictionary_of(letters: np.ndarray, sizes: np.ndarray) -> pa.DictionaryArray:
    """Dictionary of words that follow each other in ``letters``."""
    offsets = np.zeros(len(sizes) + 1, np.int32)
    np.cumsum(sizes, out=offsets[1:])
    return pa.Array.from_buffers(
        pa.binary(), len(sizes), [None, pa.py_buffer(offsets), pa.py_buffer(letters)]).dictionary_encode()


@lru_cache(maxsize=1)
def _loaded(definition: str) -> WordIds:
    return WordIds(definition)


def write_token_files(docs: DataFrame, tokenizer_file: str, path: str, end_id: int | None = None) -> None:
    """Write the token ids of all documents, in ascending ``doc_id`` order, to a
    new folder of Parquet files.

    ``tokenizer_file`` is a definition for the tokenizers library whose
    vocabulary drops white space (see ``WordIds``). ``end_id`` is appended to
    every document. A row of the files, a shard, holds whole documents with
    about a million tokens: ``codes`` (see ``encode_ids``), ``size`` (its number
    of ids), and ``doc_ids`` and ``n_tokens`` of its documents. Shards are in
    the order of ``part``, ``number``.

    Null and empty texts have no tokens but the end id. Rows without an id come
    first; rows that repeat an id all stay, next to each other.
    """
    spark = docs.sparkSession
    ship_package(spark)
    with open(tokenizer_file, encoding="utf-8") as source:
        definition = spark.sparkContext.broadcast(source.read())
    schema = StructType([
        StructField("part", IntegerType()), StructField("number", IntegerType()), StructField("size", LongType()),
        StructField("doc_ids", ArrayType(docs.schema["doc_id"].dataType)),
        StructField("n_tokens", ArrayType(LongType())), StructField("codes", BinaryType())])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, number = _loaded(definition.value), TaskContext.get().partitionId(), 0
        doc_ids, n_tokens, ids, size = [], [], [], 0

        def shard() -> pa.RecordBatch:
            keys, counts = pa.concat_arrays(doc_ids), pa.array(np.concatenate(n_tokens))
            bounds = pa.array([0, len(keys)], pa.int32())
            return pa.RecordBatch.from_arrays(
                [pa.array([part], pa.int32()), pa.array([number], pa.int32()), pa.array([size], pa.int64()),
                 pa.ListArray.from_arrays(bounds, keys), pa.ListArray.from_arrays(bounds, counts),
                 pa.array([encode_ids(np.concatenate(ids))], pa.binary())], schema.names)

        for batch in batches:
            first = 0
            for texts in slices(batch.column("text"), SLICE_BYTES, 1 << 20):
                found, counts = encoder.encode(texts)
                if end_id is not None:
                    found, counts = np.insert(found, np.cumsum(counts), end_id), counts + 1
                doc_ids.append(batch.column("doc_id").slice(first, len(texts)))
                n_tokens.append(counts)
                ids.append(found)
                first += len(texts)
                size += len(found)
                if size >= SHARD_TOKENS:
                    yield shard()
                    number += 1
                    doc_ids, n_tokens, ids, size = [], [], [], 0
        if doc_ids:
            yield shard()

    order = ["doc_id", F.xxhash64("text")]
    (docs.select("doc_id", "text").repartitionByRange(*order).sortWithinPartitions(*order)
     .mapInArrow(pack, schema).write.parquet(path))


def _shard_starts(shards: DataFrame) -> DataFrame:
    """Ids in all shards before each shard. One row a part passes the first window."""
    parts = shards.groupBy("part").agg(F.sum("size").alias("part_size"))
    parts = parts.select("part", (F.sum("part_size").over(Window.orderBy("part")) - F.col("part_size")).alias("part_start"))
    inside = F.sum("size").over(Window.partitionBy("part").orderBy("number")) - F.col("size")
    return (shards.select("part", "number", inside.alias("start"), "size").join(parts, "part")
            .select("part", "number", (F.col("part_start") + F.col("start")).alias("shard_start")))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per document of the files in ``path``: ``doc_id``, ``start`` (ids
    of all documents before it), ``n_tokens`` and ``ids_crc32``, the unsigned
    CRC-32 of its ids as little-endian unsigned 32-bit integers."""
    ship_package(spark)
    shards = spark.read.parquet(path)
    key = shards.schema["doc_ids"].dataType.elementType
    schema = StructType([StructField("part", IntegerType()), StructField("number", IntegerType()),
                         StructField("doc_id", key), StructField("inside", LongType()),
                         StructField("n_tokens", LongType()), StructField("ids_crc32", LongType())])

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                part, number, doc_ids, n_tokens, codes = (column[row] for column in batch.columns)
                ids = CodedIds(codes.as_py())
                ends = np.cumsum(n_tokens.values.to_numpy())
                starts = ends - n_tokens.values.to_numpy()
                raw = memoryview(ids.span(0, len(ids)).astype("<u4").tobytes())
                sums = [zlib.crc32(raw[4 * a: 4 * b]) for a, b in zip(starts.tolist(), ends.tolist())]
                n = len(sums)
                yield pa.RecordBatch.from_arrays(
                    [pa.repeat(part, n), pa.repeat(number, n), doc_ids.values, pa.array(starts), n_tokens.values,
                     pa.array(sums, pa.int64())], schema.names)

    rows = shards.select("part", "number", "doc_ids", "n_tokens", "codes").mapInArrow(unpack, schema)
    return (rows.join(_shard_starts(shards), ["part", "number"])
            .select("doc_id", (F.col("shard_start") + F.col("inside")).alias("start"), "n_tokens", "ids_crc32"))


@F.arrow_udf(ArrayType(LongType()))
def ids_at(codes: pa.Array, start: pa.Array, count: pa.Array) -> pa.Array:
    """``count`` ids of a shard's ``codes`` from place ``start`` on, without
    decoding the others. Places beyond the shard are left out."""
    found = []
    for data, first, n in zip(codes, start.to_pylist(), count.to_pylist()):
        ids = CodedIds(data.as_py())
        found.append(ids.span(min(first, len(ids)), min(first + n, len(ids))).astype(np.int64))
    return pa.array(found, pa.list_(pa.int64()))
