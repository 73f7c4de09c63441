"""Filter documents by fixed rules and a classifier over hashed n-grams.

Counting rules catch texts that are too short or repeat themselves. Everything
else is judged by logistic regression on hashed word and character n-grams,
trained on labelled documents and calibrated to probabilities, against a fixed
threshold.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from lotprice.llm.labelled import labelled_sample
from lotprice.llm.text import EXACT, IS_SPACE, Texts, mix, slices

BUCKETS = 4096  # for words, and as many for characters
WINDOW = 8
ROWS = 256  # texts held as feature rows at once
_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(b"#*$%&|<>")] = True
_CONTINUES = np.zeros(256, bool)
_CONTINUES[0x80:0xC0] = True  # bytes that continue a UTF-8 character


def _equal_earlier(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each key, whether it occurs more than once, and whether it occurred before."""
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    repeated, later = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    later[order[1:][same]] = True
    repeated[order[1:][same]] = True
    repeated[order[:-1][same]] = True
    return repeated, later


def rule_counts(texts: Texts) -> dict[str, np.ndarray]:
    """Per text: ``n_words``; ``word_chars``, characters inside words;
    ``n_symbols``; ``n_dup_lines``, lines with a word that equal an earlier
    line; ``n_repeat_words``, words inside 8-word windows that occur at least
    twice in the text."""
    n = len(texts)
    total = texts.prefix(EXACT)
    starts, ends, firsts = texts.words()
    n_words = np.diff(firsts)
    owner = np.repeat(np.arange(n, dtype=np.uint64), n_words)
    space = IS_SPACE[texts.data]

    hashes = texts.spans(total, starts, ends)
    repeat_words = np.zeros(n, np.int64)
    if len(hashes) >= WINDOW:
        size = len(hashes) - WINDOW + 1
        windows = np.zeros(size, np.uint64)
        for k in range(WINDOW):
            windows = mix(windows * np.uint64(0x9E3779B97F4A7C15) + hashes[k: k + size])
        whole = owner[:size] == owner[WINDOW - 1:]
        at = np.flatnonzero(whole)
        repeated, _ = _equal_earlier(windows[at] ^ mix(owner[at] + np.uint64(1)))
        change = np.zeros(len(hashes) + 1, np.int64)
        np.add.at(change, at[repeated], 1)
        np.add.at(change, at[repeated] + WINDOW, -1)
        covered = np.cumsum(change)[:-1] > 0
        repeat_words = np.bincount(owner[covered].astype(np.int64), minlength=n)

    line_starts, line_ends, first_lines = texts.runs(texts.data != 10)
    words_before = np.zeros(len(space) + 1, np.int64)
    np.cumsum(~space, out=words_before[1:])
    line_owner = np.repeat(np.arange(n, dtype=np.uint64), np.diff(first_lines))
    filled = words_before[line_ends] > words_before[line_starts]
    lines = texts.spans(total, line_starts[filled], line_ends[filled])
    _, later = _equal_earlier(lines ^ mix(line_owner[filled] + np.uint64(1)))
    return {
        "n_words": n_words,
        "word_chars": texts.counts(~space & ~_CONTINUES[texts.data]),
        "n_symbols": texts.counts(_SYMBOL[texts.data]),
        "n_dup_lines": np.bincount(line_owner[filled][later].astype(np.int64), minlength=n),
        "n_repeat_words": repeat_words,
    }


def hashed_ngrams(texts: Texts) -> np.ndarray:
    """One row per text: square roots of the shares of its words, neighbouring
    word pairs and character trigrams that fall into each bucket."""
    n, width = len(texts), 2 * BUCKETS
    starts, ends, firsts = texts.words()
    words = texts.spans(texts.prefix(EXACT), starts, ends)
    owner = np.repeat(np.arange(n), np.diff(firsts))
    pairs = mix(words[1:] ^ words[:-1])[owner[1:] == owner[:-1]]
    pair_owner = owner[1:][owner[1:] == owner[:-1]]
    buckets = [owner * width + (words % np.uint64(BUCKETS)).astype(np.int64),
               pair_owner * width + (pairs % np.uint64(BUCKETS)).astype(np.int64)]
    codes = texts.data.astype(np.int64)
    if len(codes) > 2:
        trigrams = (codes[:-2] * 961 + codes[1:-1] * 31 + codes[2:]) * 40503 >> 4
        row = np.repeat(np.arange(n), np.diff(texts.bounds))
        inside = row[2:] == row[:-2]
        buckets.append((row[2:] * width + BUCKETS + trigrams % BUCKETS)[inside])
    counts = np.bincount(np.concatenate(buckets), minlength=n * width).reshape(n, 2, BUCKETS)
    shares = counts / np.maximum(counts.sum(2, keepdims=True), 1)
    return np.sqrt(shares).reshape(n, width).astype(np.float32)


@dataclass
class NgramClassifier:
    """Calibrated logistic regression; ``probability`` is that of label 1."""

    weights: np.ndarray
    bias: float
    slope: float = 1.0
    shift: float = 0.0

    @classmethod
    def fit(cls, features: np.ndarray, label: np.ndarray, ridge: float = 1e-4,
            steps: int = 300) -> NgramClassifier:
        """Train on four fifths of the rows and calibrate on the rest. With one
        kind of label only, every text gets that label."""
        label = (label == 1).astype(np.float32)
        if label.min() == label.max():
            return cls(np.zeros(features.shape[1], np.float32), 4.0 if label[0] else -4.0)
        held = np.arange(len(label)) % 5 == 0
        if len(set(label[held])) < 2 or len(set(label[~held])) < 2:
            held = np.ones(len(label), bool)
            train = held
        else:
            train = ~held
        x, y = features[train], label[train]
        balance = np.where(y == 1, 0.5 / y.mean(), 0.5 / (1 - y.mean())).astype(np.float32)
        weights, bias = np.zeros(x.shape[1], np.float32), 0.0
        momentum, momentum_bias, rate = np.zeros_like(weights), 0.0, 4.0
        for _ in range(steps):
            error = balance * (1 / (1 + np.exp(-(x @ weights + bias))) - y) / len(y)
            momentum = 0.9 * momentum + x.T @ error + ridge * weights
            momentum_bias = 0.9 * momentum_bias + error.sum()
            weights, bias = weights - rate * momentum, bias - rate * float(momentum_bias)
        model = cls(weights, bias)
        model._calibrate(features[held] @ weights + bias, label[held])
        return model

    def _calibrate(self, raw: np.ndarray, label: np.ndarray) -> None:
        """Platt scaling with smoothed targets, by Newton steps."""
        ones = label.sum()
        target = np.where(label == 1, (ones + 1) / (ones + 2), 1 / (len(label) - ones + 2))
        design = np.stack([raw, np.ones_like(raw)], axis=1).astype(float)
        found = np.array([1.0, 0.0])
        for _ in range(30):
            chance = 1 / (1 + np.exp(-np.clip(design @ found, -30, 30)))
            curve = (design * (chance * (1 - chance))[:, None]).T @ design + 1e-3 * np.eye(2)
            found += np.linalg.solve(curve, design.T @ (target - chance) - 1e-3 * (found - [1, 0]))
        if found[0] > 0:
            self.slope, self.shift = float(found[0]), float(found[1])

    def probability(self, features: np.ndarray) -> np.ndarray:
        raw = self.slope * (features @ self.weights + self.bias) + self.shift
        return 1 / (1 + np.exp(-np.clip(raw, -30, 30)))


@F.arrow_udf(BinaryType())
def _ngrams(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for column in columns:
        yield pa.array([row.tobytes() for texts in slices(column, rows=ROWS) for row in hashed_ngrams(texts)], pa.binary())


def train_ngram_classifier(docs: DataFrame, labels: DataFrame, max_rows: int = 3_000) -> NgramClassifier:
    """Fit on the whole texts of at most ``max_rows`` labelled documents
    (``labels``: doc_id, quality 0/1); each sends 32 KB of features.
    Without any, every text has probability 0.5."""
    rows = (labelled_sample(docs, labels, "quality", max_rows)
            .select(_ngrams("text").alias("features"), "label").toPandas())
    if rows.empty:
        return NgramClassifier(np.zeros(2 * BUCKETS, np.float32), 0.0)
    features = np.frombuffer(b"".join(rows["features"]), np.float32).reshape(len(rows), -1)
    return NgramClassifier.fit(features, rows["label"].to_numpy())


def quality_rules(model: NgramClassifier, min_words: int = 20, max_repeat_percent: int = 30,
                  min_probability: float = 0.5):
    """A column function from a text to its counts, ``base_failed`` (too few
    words, or too large a share in repeated windows), the classifier's
    ``probability`` and ``kept``. Null counts as an empty text, which fails."""

    @F.arrow_udf("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
                 "base_failed boolean, probability double, kept boolean")
    def judge(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            parts = []
            for texts in slices(column, rows=ROWS):
                found = rule_counts(texts)
                failed = ((found["n_words"] < min_words)
                          | (100 * found["n_repeat_words"] > max_repeat_percent * found["n_words"]))
                chance = model.probability(hashed_ngrams(texts)).astype(float)
                parts.append([*found.values(), failed, chance, ~failed & (chance >= min_probability)])
            names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                     "base_failed", "probability", "kept"]
            kinds = [pa.int64()] * 5 + [pa.bool_(), pa.float64(), pa.bool_()]
            yield pa.StructArray.from_arrays(
                [pa.array(np.concatenate(c) if c else [], kind)
                 for c, kind in zip(list(zip(*parts)) or [()] * 8, kinds)], names)

    return judge
