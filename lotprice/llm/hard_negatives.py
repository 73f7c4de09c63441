"""Mine hard negatives for anchors by exact inner-product search in cover trees.

Vectors are lengthened by one component to a common norm, so a large inner
product means a small distance. A cover tree halves its covering radii from level
to level where the vectors allow it. The distance to a node's centre and the
node's radius bound every inner product inside. The search descends to the most
promising leaves first, skips nodes outside the wanted score windows or below the
best scores found so far, and computes exact scores in the remaining leaves.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from lotprice.llm.storage import stored
from lotprice.session import ship_package

BLOCK_ROWS = 32_768  # vectors in one tree
ANCHOR_ROWS = 16_384  # anchors that meet a tree at once
LEAF_ROWS = 512
CENTRES = 16
QUERIES = 2_048
_ANY = (-(2**62), 2**62)


@dataclass
class CoverTree:
    """Nodes cover consecutive rows of ``order``; a node without children is a leaf."""

    order: np.ndarray
    first: np.ndarray
    last: np.ndarray
    centre: np.ndarray  # a row that is the node's centre
    radius: np.ndarray
    level: np.ndarray
    parent: np.ndarray
    leaf: np.ndarray
    norm: float  # common norm of the lengthened vectors


def cover_tree(vectors: np.ndarray) -> CoverTree:
    """Build a tree over integer-valued vectors, level by level."""
    squares = np.einsum("ij,ij->i", vectors, vectors)
    norm = float(np.sqrt(squares.max(initial=0.0)))
    points = np.column_stack([vectors, np.sqrt(np.maximum(norm**2 - squares, 0))])
    order = np.arange(len(points))

    def distance(rows: np.ndarray, centre: int) -> np.ndarray:
        return np.sqrt(((points[rows] - points[centre]) ** 2).sum(1))

    nodes = []  # first, last, centre, radius, level, parent, leaf
    waiting = [(0, len(points), 0, distance(order, 0).max(), 0, -1)] if len(points) else []
    while waiting:
        first, last, centre, radius, level, parent = waiting.pop()
        nodes.append([first, last, centre, radius, level, parent, True])
        if last - first <= LEAF_ROWS or radius == 0:
            continue
        nodes[-1][-1] = False
        rows = order[first:last]
        nearest, owner, centres = distance(rows, centre), np.zeros(len(rows), np.int64), [centre]
        while nearest.max() > radius / 2 and len(centres) < CENTRES:
            centres.append(int(rows[nearest.argmax()]))
            away = distance(rows, centres[-1])
            owner[away < nearest] = len(centres) - 1
            nearest = np.minimum(nearest, away)
        by_owner = np.argsort(owner, kind="stable")
        order[first:last] = rows[by_owner]
        ends = np.cumsum(np.bincount(owner, minlength=len(centres)))
        for k, (a, b) in enumerate(zip([0, *ends], ends)):
            if b > a:
                waiting.append((first + a, first + b, centres[k], nearest[by_owner[a:b]].max(), level + 1, len(nodes) - 1))
    columns = list(zip(*nodes)) if nodes else [()] * 7
    return CoverTree(order, *(np.array(c, t) for c, t in zip(columns, (int, int, int, float, int, int, bool))), norm)


def _ranked(query, score, ids, lows, highs, k):
    """Order finds by query, score (highest first) and id; for each window mark
    the first ``k`` of a query inside it."""
    order = np.lexsort((ids, -score, query))
    query, score, ids = query[order], score[order], ids[order]
    marks = []
    for low, high in zip(lows.T, highs.T):
        inside = (score >= low[query]) & (score <= high[query])
        count = np.cumsum(inside)
        before = np.append(0, count)[np.searchsorted(query, query)]
        marks.append(inside & (count - before <= k))
    return query, score, ids, np.array(marks)


def search(tree: CoverTree, vectors: np.ndarray, ids: np.ndarray, labels: np.ndarray, queries: np.ndarray,
           query_ids: np.ndarray, query_labels: np.ndarray, lows: np.ndarray, highs: np.ndarray, k: int,
           same_label: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """For every query and window [low, high] the ``k`` highest inner products
    inside it, with rows of the same or of another label.

    Returns the query, window, score and id of each find.
    """
    length = np.einsum("ij,ij->i", queries, queries) + tree.norm**2
    distance = np.sqrt(np.maximum(length[:, None] - 2 * queries @ vectors[tree.centre].T, 0))
    # One unit of slack covers rounding, as scores are whole numbers.
    most = (length[:, None] - np.maximum(distance - tree.radius, 0) ** 2) / 2 + 1
    least = (length[:, None] - (distance + tree.radius) ** 2) / 2 - 1
    open_nodes = (most >= lows.min(1)[:, None]) & (least <= highs.max(1)[:, None])
    for node in np.flatnonzero(tree.parent >= 0):  # parents come before their children
        open_nodes[:, node] &= open_nodes[:, tree.parent[node]]
    leaves = np.flatnonzero(tree.leaf & open_nodes.any(0))
    leaves = leaves[np.argsort(-np.where(open_nodes[:, leaves], most[:, leaves], -np.inf).max(0))]

    needed, top = lows.min(1).astype(float), highs.max(1)
    found = (np.zeros(0, np.int64), np.zeros(0), np.zeros(0, ids.dtype))
    marks = np.zeros((lows.shape[1], 0), bool)
    for leaf in leaves:
        asking = np.flatnonzero(open_nodes[:, leaf] & (most[:, leaf] >= needed))
        if not len(asking):
            continue
        rows = tree.order[tree.first[leaf]: tree.last[leaf]]
        scores = queries[asking] @ vectors[rows].T
        query, row = np.nonzero((scores >= needed[asking, None]) & (scores <= top[asking, None]))
        score, query, row = scores[query, row], asking[query], rows[row]
        fits = ((labels[row] == query_labels[query]) == same_label) & (ids[row] != query_ids[query])
        if not fits.any():
            continue
        found = tuple(np.concatenate(pair) for pair in zip(found, (query[fits], score[fits], ids[row[fits]])))
        *found, marks = _ranked(*found, lows, highs, k)
        # A window with k finds needs no score below its last one.
        reached = lows.astype(float)
        for window, own in enumerate(marks):
            full = np.bincount(found[0][own], minlength=len(queries)) == k
            last = np.full(len(queries), np.inf)
            np.minimum.at(last, found[0][own], found[1][own])
            reached[full, window] = last[full]
        needed = reached.min(1)
        keep = marks.any(0)
        found, marks = tuple(column[keep] for column in found), marks[:, keep]
    window, at = np.nonzero(marks)
    return found[0][at], window, found[1][at].astype(np.int64), found[2][at]


def _best(rows: DataFrame, anchors: DataFrame, k: int, same_label: bool, scale: int) -> DataFrame:
    """``anchor_id``, ``place`` (of the window), ``id`` and ``score`` of each
    window's ``k`` best rows. Anchors (id, label, vector, lows, highs) and rows
    meet in groups of bounded size."""
    parts = max(1, -(-rows.count() // BLOCK_ROWS))
    chunks = max(1, -(-anchors.count() // ANCHOR_ROWS))

    def numbers(table: pa.Table, name: str) -> np.ndarray:
        return np.asarray(table.column(name).combine_chunks().flatten()).reshape(len(table), -1)

    def compare(left: pa.Table, right: pa.Table) -> pa.Table:
        result = [[], [], [], []]
        if len(left) and len(right):
            vectors = np.floor(scale * numbers(left, "vector").astype(float))
            wanted = np.floor(scale * numbers(right, "vector").astype(float))
            lows, highs = numbers(right, "lows"), numbers(right, "highs")
            ids, labels = left.column("id").to_numpy(), left.column("label").to_numpy()
            own_ids, own_labels = right.column("id").to_numpy(), right.column("label").to_numpy()
            tree = cover_tree(vectors)
            for a in range(0, len(right), QUERIES):
                part = slice(a, a + QUERIES)
                query, window, score, found = search(
                    tree, vectors, ids, labels, wanted[part], own_ids[part], own_labels[part], lows[part], highs[part],
                    k, same_label)
                for column, values in zip(result, (own_ids[part][query], window, found, score)):
                    column.append(values)
        arrays = [np.concatenate(column) if column else np.zeros(0, np.int64) for column in result]
        return pa.table(dict(zip(("anchor_id", "place", "id", "score"), (a.astype(np.int64) for a in arrays))))

    size = F.size("vector").alias("size")
    left = rows.select("id", "label", "vector", size, F.pmod(F.xxhash64("id"), F.lit(parts)).alias("part"),
                       F.explode(F.sequence(F.lit(0), F.lit(chunks - 1))).alias("chunk"))
    right = anchors.select("id", "label", "vector", "lows", "highs", size,
                           F.explode(F.sequence(F.lit(0).cast("long"), F.lit(parts - 1).cast("long"))).alias("part"),
                           F.pmod(F.xxhash64("id"), F.lit(chunks)).cast("int").alias("chunk"))
    keys = ["size", "part", "chunk"]
    found = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(
        compare, "anchor_id long, place long, id long, score long")
    rank = F.row_number().over(Window.partitionBy("anchor_id", "place").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k)


def hard_negatives(rows: DataFrame, is_anchor, positives: int = 5, negatives: int = 3, least: int = 50,
                   most: int = 95, scale: int = 256) -> DataFrame:
    """For each anchor and positive, the most similar rows of another label that
    score between ``least`` and ``most`` percent of the positive's score.

    ``rows``: vec_id (long), embedding (array of numbers), label. ``is_anchor``
    is a condition on them. A score is the inner product of two vectors after
    each component x became floor(scale * x). An anchor's positives are the
    ``positives`` other rows of its label with the highest scores. Returns
    ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``,
    ``positive_score`` and ``negative_score``; equal scores go by id.

    Rows with a null id, label or vector, or with a null or non-finite component,
    take no part; vectors meet only those of their own length. Of anchors that
    repeat an id one is used; all other repeated rows count on their own, but
    never as partners of an anchor with their id.
    """
    ship_package(rows.sparkSession)
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    valid = (rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite & (F.size("embedding") > 0)))
    named = [F.col("vec_id").alias("id"), F.col("label").cast("long").alias("label"), F.col("embedding").alias("vector")]
    anchors = (valid.where(is_anchor).select(*named).groupBy("id")
               .agg(F.min(F.struct("label", "vector")).alias("row")).select("id", "row.*"))
    candidates = valid.select(*named)

    everything = anchors.withColumns({"lows": F.array(F.lit(_ANY[0])), "highs": F.array(F.lit(_ANY[1]))})
    close = stored(_best(candidates, everything, positives, True, scale)
                   .select("anchor_id", F.col("id").alias("positive_id"), F.col("score").alias("positive_score"),
                           (F.col("rank") - 1).cast("long").alias("place")), "positives")
    # Below a negative score no window is open. Missing positives leave theirs empty.
    windows = (close.where("positive_score >= 0").groupBy(F.col("anchor_id").alias("id"))
               .agg(F.map_from_entries(F.collect_list(F.struct("place", "positive_score"))).alias("scores")))
    places = [F.try_element_at("scores", F.lit(k).cast("long")) for k in range(positives)]
    windows = windows.select(
        "id", F.array(*(F.coalesce(F.ceil(p * least / 100), F.lit(1)).cast("long") for p in places)).alias("lows"),
        F.array(*(F.coalesce(F.floor(p * most / 100), F.lit(0)).cast("long") for p in places)).alias("highs"))
    found = _best(candidates, anchors.join(windows, "id"), negatives, False, scale)
    return (found.join(close, ["anchor_id", "place"])
            .select("anchor_id", "positive_id", F.col("rank").cast("int").alias("rank"), F.col("id").alias("negative_id"),
                    "positive_score", F.col("score").alias("negative_score")))
