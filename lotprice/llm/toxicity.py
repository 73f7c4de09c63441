"""Predict how severe the toxicity of a text is (cumulative-link regression).

Severity has ordered grades: 0 clean, then 1 to 3. One weight per text feature
is shared by all grades, and each grade has its own threshold on the weighted
sum, so P(severity >= k) = logistic(features @ weights - threshold k). Features
are few out of many: the words and word beginnings that tell toxic labelled
documents from clean ones.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotprice.llm.labelled import labelled_sample
from lotprice.llm.text import CASELESS, Texts, slices

BEGINNINGS = (4, 5, 6)  # bytes
GRADES = 3
_LETTER = np.zeros(256, bool)
_LETTER[[*range(65, 91), *range(97, 123), *range(128, 256)]] = True


def _word_features(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every word (run of letters) and of its beginnings, one column
    each, and the row of each word's text. 0 stands for no such beginning."""
    starts, ends, firsts = texts.runs(_LETTER[texts.data])
    total = texts.prefix(CASELESS)
    columns = [texts.spans(total, starts, ends)]
    for length in BEGINNINGS:
        cut = np.minimum(starts + length, ends)
        columns.append(np.where(ends - starts > length, texts.spans(total, starts, cut), np.uint64(0)))
    return np.stack(columns, axis=1), np.repeat(np.arange(len(texts)), np.diff(firsts))


def feature_counts(texts: Texts, vocabulary: np.ndarray) -> np.ndarray:
    """How often each feature of the sorted ``vocabulary`` occurs in each text."""
    features, owner = _word_features(texts)
    size = max(len(vocabulary), 1)
    result = np.zeros(len(texts) * size, np.int64)
    if len(vocabulary):
        for column in features.T:
            at = np.minimum(np.searchsorted(vocabulary, column), size - 1)
            hit = vocabulary[at] == column
            result += np.bincount(owner[hit] * size + at[hit], minlength=len(result))
    return result.reshape(len(texts), size)


def _telling_features(sample: DataFrame, max_features: int, min_docs: int, min_ratio: float) -> np.ndarray:
    """Hashes of the features that are far more frequent in toxic documents,
    counted once per document over the whole sample."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            toxic, first = np.asarray(batch.column("label")) > 0, 0
            for texts in slices(batch.column("text")):
                features, owner = _word_features(texts)
                cuts = np.searchsorted(owner, np.arange(1, len(texts)))
                rows = [np.unique(part) for part in np.split(features, cuts)]
                mark = np.repeat(toxic[first: first + len(texts)], [len(r) for r in rows])
                found, at = np.unique(np.concatenate(rows), return_inverse=True)
                n_toxic = np.bincount(at[mark], minlength=len(found))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(found.view(np.int64)), pa.array(n_toxic),
                     pa.array(np.bincount(at, minlength=len(found)) - n_toxic)],
                    ["feature", "toxic", "clean"])
                first += len(texts)

    sizes = sample.agg(F.count_if(F.col("label") > 0), F.count("*")).first()
    n_toxic, n_clean = sizes[0], sizes[1] - sizes[0]
    ratio = ((F.col("toxic") + 0.1) / n_toxic) / ((F.col("clean") + 0.1) / max(n_clean, 1))
    best = (sample.mapInArrow(count, "feature long, toxic long, clean long")
            .groupBy("feature").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
            .where((F.col("toxic") >= min_docs) & (F.col("feature") != 0) & (ratio >= min_ratio))
            .orderBy((F.col("toxic") * F.log(ratio)).desc(), "feature").limit(max_features)
            .select("feature").toPandas()) if n_toxic else None
    return np.sort(best["feature"].to_numpy(np.int64).view(np.uint64)) if best is not None else np.zeros(0, np.uint64)


def severity_grades(counts: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Grades of labelled texts: 0 where clean; toxic ones are split into equal
    thirds by how many of the telling features they hold."""
    held = (counts > 0).sum(1)
    grades = np.zeros(len(counts), np.int64)
    if toxic.any():
        bounds = np.quantile(held[toxic], np.arange(1, GRADES) / GRADES)
        grades[toxic] = 1 + (held[toxic][:, None] > bounds).sum(1)
    return grades


@dataclass
class OrdinalRegression:
    weights: np.ndarray
    thresholds: np.ndarray

    @classmethod
    def fit(cls, features: np.ndarray, grades: np.ndarray, ridge: float = 1e-5, steps: int = 600) -> OrdinalRegression:
        """Maximum likelihood by Adam steps. Thresholds stay in order, since
        every one is the one before plus a positive gap."""
        n, count = len(grades), GRADES
        weights = np.zeros(features.shape[1])
        first, gaps = 2.0, np.zeros(count - 1)
        place = np.zeros((2, len(weights) + count))
        for step in range(1, steps + 1):
            thresholds = first + np.concatenate([[0], np.cumsum(np.exp(gaps))])
            score = features @ weights
            above = 1 / (1 + np.exp(-np.clip(score[:, None] - thresholds, -30, 30)))
            edges = np.concatenate([np.ones((n, 1)), above, np.zeros((n, 1))], axis=1)
            steepness = np.concatenate([np.zeros((n, 1)), above * (1 - above), np.zeros((n, 1))], axis=1)
            row = np.arange(n)
            chance = np.maximum(edges[row, grades] - edges[row, grades + 1], 1e-9)
            low, high = steepness[row, grades] / chance, steepness[row, grades + 1] / chance
            by_threshold = np.array([(low * (grades == k)).sum() - (high * (grades == k - 1)).sum()
                                     for k in range(1, count + 1)]) / n
            slope = np.concatenate([
                -(features.T @ (low - high)) / n + ridge * weights, [by_threshold.sum()],
                [by_threshold[k:].sum() * np.exp(gaps[k - 1]) for k in range(1, count)]])
            place = np.stack([0.9 * place[0] + 0.1 * slope, 0.999 * place[1] + 0.001 * slope**2])
            move = 0.05 * (place[0] / (1 - 0.9**step)) / (np.sqrt(place[1] / (1 - 0.999**step)) + 1e-8)
            weights, first, gaps = weights - move[:-count], first - move[-count], gaps - move[len(move) - count + 1:]
        return cls(weights, first + np.concatenate([[0], np.cumsum(np.exp(gaps))]))

    def at_least(self, features: np.ndarray) -> np.ndarray:
        """P(severity >= 1), P(severity >= 2), ... for each row."""
        return 1 / (1 + np.exp(-np.clip((features @ self.weights)[:, None] - self.thresholds, -30, 30)))


@dataclass
class ToxicityModel:
    vocabulary: np.ndarray
    regression: OrdinalRegression

    def at_least(self, texts: Texts) -> np.ndarray:
        return self.regression.at_least(np.log1p(feature_counts(texts, self.vocabulary)))


def train_toxicity(docs: DataFrame, labels: DataFrame, max_rows: int = 20_000, max_features: int = 300,
                   min_docs: int = 3, min_ratio: float = 8.0) -> ToxicityModel:
    """Fit on the whole texts of at most ``max_rows`` labelled documents
    (``labels``: doc_id, toxic 0/1). Without toxic ones, or any at all, nothing is toxic."""
    sample = labelled_sample(docs, labels, "toxic", max_rows)
    vocabulary = _telling_features(sample, max_features, min_docs, min_ratio)

    @F.arrow_udf("array<int>")
    def counted(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            yield pa.array([row for texts in slices(column)
                            for row in feature_counts(texts, vocabulary).astype(np.int32)], pa.list_(pa.int32()))

    rows = sample.select(counted("text").alias("counts"), "label").toPandas()
    if rows.empty:
        return ToxicityModel(vocabulary, OrdinalRegression(np.zeros(1), np.full(GRADES, 30.0)))
    counts, toxic = np.stack(rows["counts"]), rows["label"].to_numpy() > 0
    return ToxicityModel(vocabulary, OrdinalRegression.fit(np.log1p(counts), severity_grades(counts, toxic)))


def toxicity(model: ToxicityModel):
    """A column function from a text to ``severity`` (expected grade, 0 to 3),
    ``probability`` that it is toxic at all, and ``toxic`` (at least even
    odds). Null counts as an empty text."""

    @F.arrow_udf("severity double, probability double, toxic boolean")
    def score(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            parts = [model.at_least(texts) for texts in slices(column)]
            above = np.concatenate(parts) if parts else np.zeros((0, GRADES))
            yield pa.StructArray.from_arrays(
                [pa.array(above.sum(1)), pa.array(above[:, 0]), pa.array(above[:, 0] >= 0.5)],
                ["severity", "probability", "toxic"])

    return score
