"""Score document quality from preference pairs (Bradley-Terry ranking).

Every pair of a good and a bad labelled document says that the first is to be
preferred. The model learns one weight per style feature from the logistic
loss on the pair's feature difference, which ranks all documents on one scale.
The cut between good and bad is the quantile of the labelled documents' scores
at the share of bad ones.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from lotprice.llm.labelled import labelled_sample
from lotprice.llm.text import EXACT, IS_SPACE, Texts, slices

_LETTER = np.zeros(256, bool)
_LETTER[[*range(65, 91), *range(97, 123), *range(128, 256)]] = True
_KINDS = {
    "upper": [*range(65, 91)],
    "digit": [*range(48, 58)],
    "newline": [10],
    "symbol": list(b"#*$%&|<>^~=+_\\{}[]@"),
    "exclamation": list(b"!?"),
    "full stop": list(b".,;:"),
    "bracket or quote": list(b"\"'()/-`"),
}


def style_features(texts: Texts) -> np.ndarray:
    """One row per text: how often kinds of characters occur for each word,
    how often words repeat within a short distance, and word lengths."""
    starts, ends, firsts = texts.words()
    n_words = np.diff(firsts)
    per_word = np.maximum(n_words, 1)
    columns = [np.log1p(n_words)]
    for codes in _KINDS.values():
        marked = np.zeros(256, bool)
        marked[codes] = True
        columns.append(np.log1p(20 * texts.counts(marked[texts.data]) / per_word))
    hashes = texts.spans(texts.prefix(EXACT), starts, ends)
    owner = np.repeat(np.arange(len(texts)), n_words)
    for distance in (1, 2, 3):
        same = (hashes[distance:] == hashes[:-distance]) & (owner[distance:] == owner[:-distance])
        columns.append(np.log1p(20 * np.bincount(owner[distance:][same], minlength=len(texts)) / per_word))
    letters = texts.counts(_LETTER[texts.data])
    size = texts.counts(~IS_SPACE[texts.data])
    columns += [np.log1p(size / per_word), letters / np.maximum(size, 1)]
    return np.stack(columns, axis=1)


def _rank_weights(features: np.ndarray, good: np.ndarray, pairs: int, ridge: float) -> np.ndarray:
    """Newton steps on the logistic loss of (good - bad) feature differences."""
    choose = np.random.default_rng(7)
    difference = (features[choose.choice(np.flatnonzero(good), pairs)]
                  - features[choose.choice(np.flatnonzero(~good), pairs)])
    weights = np.zeros(features.shape[1])
    for _ in range(25):
        chance = 1 / (1 + np.exp(-np.clip(difference @ weights, -30, 30)))
        slope = difference.T @ (1 - chance) / pairs - ridge * weights
        curve = (difference * (chance * (1 - chance))[:, None]).T @ difference / pairs
        step = np.linalg.solve(curve + ridge * np.eye(len(weights)), slope)
        weights += step
        if np.abs(step).max() < 1e-6:
            break
    return weights


@dataclass
class QualityRank:
    """Score = logistic function of (features @ weights - cut)."""

    weights: np.ndarray
    cut: float

    @classmethod
    def fit(cls, features: np.ndarray, label: np.ndarray, pairs: int = 100_000,
            ridge: float = 1e-3) -> QualityRank:
        """Learn from labels 1 (good) and 0. With one kind of label only there
        is no pair to learn from, and every document gets that label."""
        good = label == 1
        if good.all() or not good.any():
            return cls(np.zeros(features.shape[1]), -2.0 if good.all() and len(good) else 2.0)
        centre, spread = features.mean(0), features.std(0) + 1e-9
        weights = _rank_weights((features - centre) / spread, good, pairs, ridge) / spread
        cut = np.quantile(features @ weights, 1 - good.mean(), method="midpoint")
        return cls(weights, float(cut))

    def scores(self, features: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(features @ self.weights - self.cut, -30, 30)))


@F.arrow_udf(ArrayType(DoubleType()))
def _style(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for column in columns:
        rows = [row for texts in slices(column) for row in style_features(texts)]
        yield pa.array(rows, pa.list_(pa.float64()))


def train_quality_rank(docs: DataFrame, labels: DataFrame, max_rows: int = 20_000) -> QualityRank:
    """Fit on the whole texts of at most ``max_rows`` labelled documents
    (``labels``: doc_id, quality 0/1). Without any, every text scores 0.5."""
    rows = (labelled_sample(docs, labels, "quality", max_rows)
            .select(_style("text").alias("features"), "label").toPandas())
    if rows.empty:
        return QualityRank(np.zeros(len(_KINDS) + 6), 0.0)
    return QualityRank.fit(np.stack(rows["features"]), rows["label"].to_numpy())


def quality_score(model: QualityRank):
    """A column function from a text to its score, 0 to 1. Null counts as an
    empty text; an empty text is scored like any other."""

    @F.arrow_udf("double")
    def score(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            parts = [model.scores(style_features(texts)) for texts in slices(column)]
            yield pa.array(np.concatenate(parts) if parts else [], pa.float64())

    return score
