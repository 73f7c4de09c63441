"""Find and cut passages that repeat across or inside documents.

Texts are cut into variable chunks where a gear rolling hash of the last bytes
peaks, so borders depend on nearby content only: text inserted before a passage
does not shift the passage's chunks. Chunks are deduplicated by digest, and
neighbouring repeated chunks make up a passage. Its ends, which lie inside chunks
that differ, are then found by comparing bytes with the text that held it first.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from lotprice.llm.storage import stored
from lotprice.llm.text import EXACT, IS_SPACE, Texts, slices

REACH = 24  # a chunk border is the highest hash within this many bytes on both sides
HASHED = 32  # bytes that a gear hash depends on
NEAR = 8  # so many chunks at either end of a passage say which texts may continue it
_GEAR = np.random.default_rng(4242).integers(0, 2**32, 256, dtype=np.uint32)


def gear_hashes(data: np.ndarray) -> np.ndarray:
    """The gear hash ``h = 2 h + g[byte]`` (32 bits, so of the last 32 bytes) at
    every byte, built by doubling the number of bytes covered."""
    hashes = _GEAR[data]
    for width in (1, 2, 4, 8, 16):
        longer = hashes.copy()
        longer[width:] += hashes[:-width] << np.uint32(width)
        hashes = longer
    return hashes


def chunk_starts(texts: Texts) -> np.ndarray:
    """Where chunks start: at each text's first byte and at hash peaks."""
    hashes = gear_hashes(texts.data)
    size, window = len(hashes), 2 * REACH + 1
    highest, width = np.pad(hashes, REACH), 1
    while width < window:
        step = min(width, window - width)
        highest[: len(highest) - step] = np.maximum(highest[: len(highest) - step], highest[step:])
        width += step
    peaks = hashes == highest[:size]
    peaks[texts.bounds[:-1][np.diff(texts.bounds) > 0]] = True
    return np.flatnonzero(peaks)


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, first = np.asarray(batch.column(0)), 0
        for texts in slices(batch.column(1)):
            starts = chunk_starts(texts)
            ends = np.append(starts[1:], len(texts.data))[: len(starts)]
            owner = np.searchsorted(texts.bounds, starts, "right") - 1
            # Equal text beyond a repeated chunk ends before it fixes the next border too.
            low, high = texts.bounds[owner], texts.bounds[owner + 1]
            before = np.maximum(np.append(0, starts[:-1])[: len(starts)] - REACH - HASHED + 1, low)
            after = np.minimum(np.append(ends[1:], len(texts.data))[: len(starts)] + REACH, high)
            words = texts.words()[0]
            inside = np.searchsorted(words, ends) - np.searchsorted(words, starts)
            around = np.searchsorted(words, after) - np.searchsorted(words, before) - inside
            yield pa.RecordBatch.from_arrays([
                pa.array(texts.spans(texts.prefix(EXACT), starts, ends).view(np.int64)),
                pa.array(ids[first + owner]),
                *(pa.array((at - low).astype(np.int32)) for at in (starts, ends, before, after)),
                pa.array(inside.astype(np.int32)), pa.array(around.astype(np.int32))],
                ["digest", "doc_id", "start", "end", "before", "after", "n_words", "n_around"])
            first += len(texts)


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of each wanted span of a text."""
    for batch in batches:
        rows = [(doc, span["from"], span["to"], text[span["from"]: span["to"]])
                for doc, text, spans in zip(*(column.to_pylist() for column in (
                    batch.column(0), batch.column(1).cast(pa.large_binary()), batch.column(2))))
                for span in spans]
        yield pa.RecordBatch.from_arrays(
            [pa.array([row[k] for row in rows], kind)
             for k, kind in enumerate((pa.int64(), pa.int32(), pa.int32(), pa.binary()))],
            ["doc_id", "from", "to", "piece"])


@F.arrow_udf(StructType([StructField("edge", IntegerType()), StructField("n_more", IntegerType())]))
def _extended(own: pa.Array, other: pa.Array, left: pa.Array, start: pa.Array, border: pa.Array) -> pa.Array:
    """How far two pieces agree, from their ends (``left``) or their starts.

    ``own`` starts at byte ``start`` of its text. Gives the byte of the text
    where the agreement ends, and how many words start between ``border`` and
    there."""
    edges, more = [], []
    for a, b, backwards, at, known in zip(*(column.to_pylist() for column in (own, other, left, start, border))):
        x, y = np.frombuffer(a, np.uint8), np.frombuffer(b, np.uint8)
        size = min(len(x), len(y))
        differ = np.flatnonzero(x[::-1][:size] != y[::-1][:size] if backwards else x[:size] != y[:size])
        equal = int(differ[0]) if len(differ) else size
        edge = at + (len(x) - equal if backwards else equal)
        space = IS_SPACE[x]
        word_starts = at + np.flatnonzero(~space & np.append(at == 0, space[:-1])[: len(x)])
        low, high = (edge, known) if backwards else (known, edge)
        edges.append(edge)
        more.append(int(np.count_nonzero((word_starts >= low) & (word_starts < high))))
    return pa.StructArray.from_arrays([pa.array(edges, pa.int32()), pa.array(more, pa.int32())], ["edge", "n_more"])


def _ends(runs: DataFrame, docs: DataFrame) -> DataFrame:
    """Where the equal text around each run of repeated chunks starts and ends:
    doc_id, run, start, end and n_more, the words outside the run."""
    def other_source(chunks: str):
        """Chunks that come from another place than the chunk before."""
        def differs(chunk, at):
            last = F.get(chunks, at - 1)
            return ((at == 0) | (chunk["first_doc_id"] != last["first_doc_id"])
                    | (chunk["start"] - chunk["first_start"] != last["start"] - last["first_start"]))
        return F.explode(F.filter(chunks, differs)).alias("chunk")

    shift = F.col("chunk.start") - F.col("chunk.first_start")
    left = runs.select("doc_id", "start", "before", other_source("heads")).select(
        "doc_id", F.col("start").alias("run"), F.lit(True).alias("left"), F.col("start").alias("border"),
        F.col("before").alias("from"), F.col("chunk.start").alias("to"), "chunk.first_doc_id",
        F.greatest(F.col("before") - shift, F.lit(0)).alias("first_from"), F.col("chunk.first_start").alias("first_to"))
    # One known byte more tells whether a word starts right after it.
    right = runs.select("doc_id", "start", "end", "after", other_source("tails")).select(
        "doc_id", F.col("start").alias("run"), F.lit(False).alias("left"), F.col("end").alias("border"),
        (F.col("chunk.end") - 1).alias("from"), F.col("after").alias("to"), "chunk.first_doc_id",
        (F.col("chunk.end") - 1 - shift).alias("first_from"), (F.col("after") - shift).alias("first_to"))
    sides = left.where("from < to AND first_from < first_to").unionByName(right.where("from + 1 < to"))
    spans = (sides.select("doc_id", "from", "to")
             .union(sides.select("first_doc_id", "first_from", "first_to"))
             .groupBy("doc_id").agg(F.collect_set(F.struct("from", "to")).alias("spans")))
    pieces = stored(docs.join(spans, "doc_id").select("doc_id", "text", "spans")
                    .mapInArrow(_pieces, "doc_id long, from int, to int, piece binary")
                    .dropDuplicates(["doc_id", "from", "to"]), "passage-ends")
    first = pieces.toDF("first_doc_id", "first_from", "first_to", "first_piece")
    return (sides.join(pieces, ["doc_id", "from", "to"]).join(first, ["first_doc_id", "first_from", "first_to"])
            .select("doc_id", "run", "left", _extended("piece", "first_piece", "left", "from", "border").alias("found"))
            .groupBy("doc_id", "run")
            .agg(F.min(F.when(F.col("left"), F.col("found.edge"))).alias("new_start"),
                 F.max(F.when(~F.col("left"), F.col("found.edge"))).alias("new_end"),
                 (F.coalesce(F.max(F.when(F.col("left"), F.col("found.n_more"))), F.lit(0))
                  + F.coalesce(F.max(F.when(~F.col("left"), F.col("found.n_more"))), F.lit(0))).alias("n_more")))


def repeated_passages(docs: DataFrame, min_words: int = 25) -> DataFrame:
    """Passages of at least ``min_words`` words of ``docs`` (doc_id, text) that a
    document with a smaller id, or the same one further up, holds already.

    Returns one row per passage: ``doc_id``, ``start`` and ``end`` (bytes of the
    UTF-8 text), ``n_words`` (words that start in it) and ``first_doc_id``, the
    first document that holds it. A passage is found by the whole chunks in it,
    about 50 bytes each, and reaches as far as the texts agree. One of 280 bytes
    lacks such a chunk in about 1 of 3,000 cases, a longer one more rarely; of
    157 bytes, 4 in 10 do. Null and empty texts, and rows without an id give no row.
    """
    docs = docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    chunks = docs.mapInArrow(_chunks, "digest long, doc_id long, start int, end int, before int, after int, "
                                      "n_words int, n_around int")
    shared = (chunks.groupBy("digest").agg(F.min(F.struct("doc_id", "start")).alias("first"), F.count("*").alias("n"))
              .where("n > 1")
              .select("digest", F.col("first.doc_id").alias("first_doc_id"), F.col("first.start").alias("first_start")))
    order = Window.partitionBy("doc_id").orderBy("start", "end")
    places = F.collect_list(F.struct("start", "end", "first_doc_id", "first_start"))
    runs = stored(
        chunks.join(shared, "digest")
        .where("first_doc_id < doc_id OR (first_doc_id = doc_id AND first_start < start)").drop("digest").distinct()
        .withColumn("new", F.coalesce(F.lag("end").over(order) != F.col("start"), F.lit(True)).cast("int"))
        .withColumn("passage", F.sum("new").over(order))
        .groupBy("doc_id", "passage")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"), F.min("before").alias("before"),
             F.max("after").alias("after"), F.sum("n_words").alias("n_words"), F.sum("n_around").alias("n_around"),
             F.mode("first_doc_id", True).alias("first_doc_id"),
             F.slice(F.sort_array(places), 1, NEAR).alias("heads"),
             F.slice(F.sort_array(places, False), 1, NEAR).alias("tails"))
        .where(F.col("n_words") + F.col("n_around") >= min_words).drop("passage", "n_around"), "repeated-chunks")
    return (runs.join(_ends(runs, docs).withColumnRenamed("run", "start"), ["doc_id", "start"], "left")
            .select("doc_id", F.least("start", "new_start").alias("start"), F.greatest("end", "new_end").alias("end"),
                    (F.col("n_words") + F.coalesce("n_more", F.lit(0))).alias("n_words"), "first_doc_id")
            .where(F.col("n_words") >= min_words))


def cut_passages(docs: DataFrame, passages: DataFrame) -> DataFrame:
    """``docs`` without the given ``passages`` (doc_id, start, end).

    Other texts and all columns stay as they are, and ``n_chars``, if there is
    such a column, is set anew where a text changed. A character that is only
    partly in a passage stays. A document of which nothing but white space would
    be left is dropped.
    """
    @F.arrow_udf("string")
    def cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
        touched, result = spans.is_valid(), []
        for row in np.flatnonzero(touched):
            raw, parts, at = texts[row].as_py().encode(), [], 0
            for span in sorted(spans[row].as_py(), key=lambda s: s["start"]):
                start, end = span["start"], span["end"]
                while start < end and raw[start] & 0xC0 == 0x80:
                    start += 1
                while start < end < len(raw) and raw[end] & 0xC0 == 0x80:
                    end -= 1
                parts.append(raw[at: start])
                at = max(at, end)
            result.append(b"".join([*parts, raw[at:]]).decode("utf-8", "ignore"))
        return pc.replace_with_mask(texts, touched, pa.array(result, texts.type)) if result else texts

    cut = cut.asNondeterministic()  # else the filter below would cut every text once more
    spans = (passages.groupBy(F.col("doc_id").alias("cut_id"))
             .agg(F.collect_list(F.struct("start", "end")).alias("cut_spans")))
    changed = F.col("cut_spans").isNotNull()
    result = (docs.join(spans, docs["doc_id"] == spans["cut_id"], "left")
              .withColumn("text", cut("text", "cut_spans")).where(~changed | F.col("text").rlike(r"\S")))
    if "n_chars" in docs.columns:
        kind = docs.schema["n_chars"].dataType
        result = result.withColumn("n_chars", F.when(changed, F.length("text")).otherwise(F.col("n_chars")).cast(kind))
    return result.select(*docs.columns)
