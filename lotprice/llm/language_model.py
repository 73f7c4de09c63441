"""Score texts with a log-bilinear language model next to a word-count baseline.

The model predicts each token's class from the token before it. Frequent words
are classes of their own; other words share classes by their ending, and inside
such a class a word has its smoothed relative frequency. Class vectors are
bilinear: the score of class j after class i is ``r_i M r_j + b_j``. They are
trained in numpy by noise-contrastive estimation on the class pairs counted
over the whole training corpus, and one matrix product gives the normalised log
probabilities of all pairs.

Tokens are lower-cased (A-Z) words, then one end token for each text. A token
is held as 64 bits: a hash of the word, with its ending's class in the low bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotprice.llm.storage import stored
from lotprice.llm.text import CASELESS, Texts, slices

ENDINGS = 128
OWN_CLASS = 384  # the end token and the most frequent words
CLASSES = OWN_CLASS + ENDINGS
END = np.int64(0)
SMOOTHING = 0.1
_MERGE_AT = 2_000_000


def tokens(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Every token of every text in order, and where each text's tokens start
    (then the number of all)."""
    starts, ends, firsts = texts.words()
    total = texts.prefix(CASELESS)
    words = texts.spans(total, starts, ends)
    endings = texts.spans(total, np.maximum(starts, ends - 3), ends) % np.uint64(ENDINGS)
    words = ((words & ~np.uint64(ENDINGS - 1)) | endings).view(np.int64)
    return np.insert(words, firsts[1:], END), firsts + np.arange(len(firsts))


def _merged(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    found, at = np.unique(np.concatenate(keys), return_inverse=True)
    return found, np.bincount(at, np.concatenate(counts), len(found)).astype(np.int64)


def token_frequencies(docs: DataFrame) -> DataFrame:
    """``token`` and ``count`` over all whole texts. Every task adds up its own
    counts first, in portions of bounded size."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, counts, held = [], [], 0
        for batch in batches:
            for texts in slices(batch.column(0)):
                found, times = np.unique(tokens(texts)[0], return_counts=True)
                keys.append(found)
                counts.append(times)
                held += len(found)
                if held > _MERGE_AT:
                    found, times = _merged(keys, counts)
                    keys, counts, held = [found], [times], len(found)
                    if held > _MERGE_AT // 2:
                        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(times)], ["token", "count"])
                        keys, counts, held = [], [], 0
        if keys:
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in _merged(keys, counts)], ["token", "count"])

    return (docs.select("text").mapInArrow(count, "token long, count long")
            .groupBy("token").agg(F.sum("count").alias("count")))


@dataclass
class FrequentTokens:
    """Exact counts of the tokens that make up at least one ``share``-th of the
    corpus, so there are never more than ``share`` of them."""

    token: np.ndarray
    count: np.ndarray
    own: np.ndarray  # sorted tokens that are classes of their own

    def counts(self, token: np.ndarray) -> np.ndarray:
        at = np.minimum(np.searchsorted(self.token, token), len(self.token) - 1)
        return np.where(self.token[at] == token, self.count[at], 0) if len(self.token) else np.zeros(len(token))

    def classes(self, token: np.ndarray) -> np.ndarray:
        at = np.minimum(np.searchsorted(self.own, token), len(self.own) - 1)
        return np.where(self.own[at] == token, at, OWN_CLASS + (token & (ENDINGS - 1)))


def class_pairs(docs: DataFrame, frequent) -> np.ndarray:
    """How often each class follows each, over all whole texts; a text's first
    token follows the end token. ``frequent`` is a broadcast FrequentTokens."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = np.zeros(CLASSES * CLASSES, np.int64)
        for batch in batches:
            for texts in slices(batch.column(0)):
                classes = frequent.value.classes(tokens(texts)[0])
                before = np.roll(classes, 1)  # every text ends with the end token
                pairs += np.bincount(before * CLASSES + classes, minlength=len(pairs))
        seen = np.flatnonzero(pairs)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(pairs[seen])], ["pair", "count"])

    rows = (docs.select("text").mapInArrow(count, "pair long, count long")
            .groupBy("pair").agg(F.sum("count").alias("count")).toPandas())
    pairs = np.zeros(CLASSES * CLASSES)
    pairs[rows["pair"].to_numpy(np.int64)] = rows["count"]
    return pairs.reshape(CLASSES, CLASSES)


def train_log_bilinear(pairs: np.ndarray, width: int = 32, noise: int = 20, steps: int = 400,
                       seed: int = 11) -> np.ndarray:
    """Log10 probabilities of each class (column) after each class (row).

    Noise-contrastive estimation tells each observed pair from ``noise`` pairs
    whose second class is drawn by its overall frequency. With all pairs counted
    beforehand the expectation over the noise is exact, so nothing is drawn.
    """
    size = len(pairs)
    follows = (pairs.sum(0) + 1) / (pairs.sum() + size)
    weight = pairs.sum(1, keepdims=True) / max(pairs.sum(), 1)
    observed = pairs / max(pairs.sum(), 1)
    false = noise * weight * follows
    start = np.random.default_rng(seed)
    parts = [start.normal(0, 0.1, (size, width)), np.eye(width), np.log(follows)]
    first, second = [0 * p for p in parts], [0 * p for p in parts]
    for step in range(1, steps + 1):
        vectors, middle, bias = parts
        context = vectors @ middle
        odds = context @ vectors.T + bias - np.log(noise * follows)
        real = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
        slope = observed * (1 - real) - false * real
        by_context = slope @ vectors
        slopes = [by_context @ middle.T + slope.T @ context - 1e-7 * vectors, vectors.T @ by_context, slope.sum(0)]
        for i, g in enumerate(slopes):
            first[i] = 0.9 * first[i] + 0.1 * g
            second[i] = 0.99 * second[i] + 0.01 * g * g
            parts[i] = parts[i] + 0.03 * (1 - step / (steps + 1)) * (
                first[i] / (1 - 0.9**step)) / (np.sqrt(second[i] / (1 - 0.99**step)) + 1e-10)
    vectors, middle, bias = parts
    scores = vectors @ middle @ vectors.T + bias
    top = scores.max(1, keepdims=True)
    return ((scores - top - np.log(np.exp(scores - top).sum(1, keepdims=True))) / np.log(10)).astype(np.float32)


def score_texts(docs: DataFrame, training: Column, share: int = 4_000_000) -> DataFrame:
    """``doc_id``, ``held_out``, ``n_tokens``, ``n_known``, ``train_tokens``,
    ``base_score`` and ``score`` for every row of ``docs``.

    Rows where ``training`` (a condition on ``docs``) holds are learnt from; the
    others are held out. ``base_score`` sums log10((c + 0.1) / (N + 0.1 (V + 1)))
    over the tokens, with c the token's count, N all and V distinct tokens in
    training; ``score`` is the model's log10 probability of the text. A null or
    empty text holds just its end token. Counts of frequent tokens travel to
    all tasks; every other token is looked up by a join, so none is left out.
    """
    spark = docs.sparkSession
    docs = docs.select("doc_id", "text", F.coalesce(~training, F.lit(False)).alias("held_out"))
    learnt = docs.where(~F.col("held_out"))
    frequencies = stored(token_frequencies(learnt), "token-frequencies")
    endings = (frequencies.groupBy(F.col("token").bitwiseAND(F.lit(ENDINGS - 1)).alias("ending"))
               .agg(F.sum("count").alias("n"), F.count("*").alias("v")).toPandas())
    n, v = int(endings["n"].sum()), int(endings["v"].sum())
    rows = (frequencies.where((F.col("count") * share >= n) | (F.col("token") == int(END)))
            .toPandas().sort_values("token"))
    top = rows[rows["token"] != END].nlargest(OWN_CLASS - 1, "count")["token"].to_numpy(np.int64)
    table = FrequentTokens(rows["token"].to_numpy(np.int64), rows["count"].to_numpy(np.int64),
                           np.sort(np.append(top, END)))
    frequent = spark.sparkContext.broadcast(table)

    in_class = np.zeros((2, ENDINGS))
    in_class[:, endings["ending"].to_numpy(np.int64)] = endings[["n", "v"]].to_numpy().T
    own_counts = table.counts(table.own)
    np.subtract.at(in_class[0], table.own & (ENDINGS - 1), own_counts)
    np.subtract.at(in_class[1], table.own & (ENDINGS - 1), own_counts > 0)
    model = spark.sparkContext.broadcast((
        train_log_bilinear(class_pairs(learnt, frequent)),
        np.log10(in_class[0] + SMOOTHING * (in_class[1] + 1))))
    base_total = np.log10(n + SMOOTHING * (v + 1))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, (transitions, class_totals) = frequent.value, model.value
        for batch in batches:
            first = 0
            for texts in slices(batch.column("text")):
                token, firsts = tokens(texts)
                count, classes = known.counts(token), known.classes(token)
                found = count > 0
                logs = np.where(found, np.log10(count + SMOOTHING), 0.0)
                by_model = transitions[np.roll(classes, 1), classes] + np.where(
                    classes >= OWN_CLASS, logs - class_totals[token & (ENDINGS - 1)], 0.0)
                n_tokens = np.diff(firsts)
                missing = np.flatnonzero(~found & (token != END))
                owner = np.repeat(np.arange(len(texts)), n_tokens)[missing]
                part = batch.slice(first, len(texts))
                row = np.asarray(part.column("row"))
                # A row with the text's own sums, then one for each token to look up.
                own = [n_tokens, np.add.reduceat(found.astype(np.int64), firsts[:-1]),
                       np.add.reduceat(logs - base_total, firsts[:-1]), np.add.reduceat(by_model, firsts[:-1])]
                empty = pa.nulls(len(missing))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate([row, row[owner]])),
                     pa.array(np.concatenate([row * 2654435761, token[missing]])),
                     *(pa.concat_arrays([column, empty.cast(column.type)]) for column in (
                         part.column("doc_id"), part.column("held_out"), *map(pa.array, own)))],
                    ["row", "token", "doc_id", "held_out", "n_tokens", "n_known", "base", "model"])
                first += len(texts)

    looked_up = F.col("n_tokens").isNull()
    log_count = F.when(looked_up, F.log10(F.coalesce("count", F.lit(0)) + SMOOTHING))
    id_type = docs.schema["doc_id"].dataType.simpleString()
    return (docs.withColumn("row", F.monotonically_increasing_id())
            .mapInArrow(score, f"row long, token long, doc_id {id_type}, held_out boolean, n_tokens long, "
                               "n_known long, base double, model double")
            .join(frequencies, "token", "left")
            .groupBy("row").agg(
                F.max("doc_id").alias("doc_id"), F.max("held_out").alias("held_out"),
                F.max("n_tokens").alias("n_tokens"),
                (F.sum("n_known") + F.count_if(looked_up & F.col("count").isNotNull())).alias("n_known"),
                F.lit(n).cast("long").alias("train_tokens"),
                (F.sum("base") + F.coalesce(F.sum(log_count), F.lit(0.0))).alias("base_score"),
                (F.sum("model") + F.coalesce(F.sum(log_count), F.lit(0.0))).alias("score"))
            .drop("row"))
