"""Small statistical models fitted with distributed aggregates.

Only fixed-size summaries reach the driver: the 6x6 normal equations of a
least-squares fit, or k centres of a k-means iteration. The data itself is
never collected.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def least_squares(df: DataFrame, features: Sequence[str], target: str) -> dict[str, float]:
    """Ordinary least squares with an intercept.

    X'X and X'y are summed in one aggregate pass; the tiny system is solved on
    the driver; the residual sum of squares takes a second pass.
    """
    cols = [F.lit(1.0)] + [F.col(f).cast("double") for f in features]
    names = ["intercept", *features]
    aggs = [F.count(F.lit(1)).alias("n"), F.sum(F.col(target)).alias("sy"),
            F.sum(F.col(target) * F.col(target)).alias("syy")]
    for i, ci in enumerate(cols):
        aggs.append(F.sum(ci * F.col(target)).alias(f"xy{i}"))
        for j in range(i, len(cols)):
            aggs.append(F.sum(ci * cols[j]).alias(f"xx{i}_{j}"))
    row = df.agg(*aggs).first()
    p = len(cols)
    xtx = np.zeros((p, p))
    xty = np.zeros(p)
    for i in range(p):
        xty[i] = row[f"xy{i}"]
        for j in range(i, p):
            xtx[i, j] = xtx[j, i] = row[f"xx{i}_{j}"]
    beta = np.linalg.lstsq(xtx, xty, rcond=None)[0]
    n = int(row["n"])
    prediction = sum((F.lit(float(b)) * c for b, c in zip(beta, cols)), F.lit(0.0))
    sse = df.agg(F.sum(F.pow(F.col(target) - prediction, 2)).alias("sse")).first()["sse"]
    mean = row["sy"] / n
    sst = row["syy"] - n * mean * mean
    out = {name: float(b) for name, b in zip(names, beta)}
    out["r2"] = float(1.0 - sse / sst) if sst > 0 else float("nan")
    out["rows"] = float(n)
    return out


def _sq_distance(vec: Column, centre: Sequence[float]) -> Column:
    """Squared Euclidean distance between an array column and a fixed point."""
    point = F.array(*[F.lit(float(c)) for c in centre])
    return F.aggregate(F.zip_with(vec, point, lambda a, b: (a - b) * (a - b)), F.lit(0.0),
                       lambda acc, x: acc + x)


def _assign(vec: Column, centres: np.ndarray) -> tuple[Column, Column]:
    """Nearest centre (ties to the lower index) and its squared distance."""
    dists = F.array(*[_sq_distance(vec, c) for c in centres])
    best_d = F.array_min(dists)
    return (F.array_position(dists, best_d) - 1).cast("int"), best_d


def kmeans(df: DataFrame, vector: str, initial: np.ndarray) -> tuple[DataFrame, np.ndarray]:
    """Lloyd's k-means from given initial centres until assignments settle.

    ``vector`` is an array<double> column of fixed length. Each iteration is
    one aggregate (per-cluster means, k rows to the driver); an empty cluster
    keeps its centre. It ends when no row changes its cluster. Returns ``df`` with ``cluster`` and ``sq_distance`` plus the
    final centres.
    """
    centres = np.array(initial, dtype="float64")
    dim = centres.shape[1]
    vec = F.col(vector)
    previous = None
    while True:
        cluster, _d = _assign(vec, centres)
        moved = F.lit(True) if previous is None else cluster != _assign(vec, previous)[0]
        stats = (df.select(cluster.alias("c"), vec.alias("v"), moved.alias("moved"))
                 .groupBy("c").agg(F.count_if("moved").alias("moved"),
                                   *[F.avg(F.col("v")[i]).alias(f"m{i}") for i in range(dim)])
                 .collect())
        if not any(r["moved"] for r in stats):
            break
        updated = centres.copy()
        for r in stats:
            updated[r["c"]] = [r[f"m{i}"] for i in range(dim)]
        previous, centres = centres, updated
    cluster, d = _assign(vec, centres)
    return df.withColumn("cluster", cluster).withColumn("sq_distance", d), centres
