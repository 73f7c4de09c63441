"""The pricing arithmetic of both models, as native column expressions."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(x) -> Column:
    if isinstance(x, Column):
        return x
    if isinstance(x, str):
        return F.col(x)
    return F.lit(x)


def safe_capacity(capacity: Column | str) -> Column:
    """Capacity with 0 replaced by 1 (negative values pass through)."""
    capacity = _c(capacity)
    return F.when(capacity == 0, F.lit(1)).otherwise(capacity)


def occupancy_ratio(occupancy: Column | str, capacity: Column | str) -> Column:
    """Occupancy / capacity, true division, capacity 0 treated as 1, unclipped."""
    return _c(occupancy) / safe_capacity(capacity)


def clamp(x: Column, lo, hi) -> Column:
    """Bound ``x`` to ``[lo, hi]``; a null or NaN value goes to the lower bound.

    A plain ``greatest(lo, least(x, hi))`` would send null/NaN to the upper
    bound in Spark; the pricing rule sends a missing value to the floor.
    """
    lo, hi = _c(lo), _c(hi)
    return F.when(x.isNull() | F.isnan(x), lo).otherwise(F.greatest(lo, F.least(x, hi)))


@dataclass(frozen=True)
class DemandCoefficients:
    """Weights and bounds of the daily demand price.

    demand = alpha * midrange(occupancy) / capacity + beta * mean queue
             + gamma * mean traffic + delta * max special flag + mean weight
    price  = base * (1 + lam * demand / 10), bounded to
             [floor_factor * base, ceiling_factor * base]
    """

    alpha: float = 1.0
    beta: float = 0.5
    gamma: float = -0.3
    delta: float = 2.0
    lam: float = 0.1
    base: float = 10.0
    floor_factor: float = 0.5
    ceiling_factor: float = 2.0

    @property
    def floor(self) -> float:
        return self.floor_factor * self.base

    @property
    def ceiling(self) -> float:
        return self.ceiling_factor * self.base

    def as_dict(self) -> dict:
        return {k: getattr(self, k) for k in (
            "alpha", "beta", "gamma", "delta", "lam", "base", "floor_factor", "ceiling_factor")}


DEFAULT_COEFFICIENTS = DemandCoefficients()


def demand_score(occ_max, occ_min, cap, queue_sum, n, traffic_sum, special_max, vweight_sum,
                 coef: DemandCoefficients = DEFAULT_COEFFICIENTS,
                 empty_defaults: bool = False) -> Column:
    """Demand score from a group's aggregates.

    With ``empty_defaults`` a zero count uses the mean defaults queue 0,
    traffic 0 and weight 1.0 instead of dividing by zero.
    """
    occ_max, occ_min, cap = _c(occ_max), _c(occ_min), _c(cap)
    queue_sum, n, traffic_sum = _c(queue_sum), _c(n), _c(traffic_sum)
    special_max, vweight_sum = _c(special_max), _c(vweight_sum)
    c = safe_capacity(cap)
    if empty_defaults:
        queue_avg = F.when(n == 0, F.lit(0.0)).otherwise(queue_sum / n)
        traffic_avg = F.when(n == 0, F.lit(0.0)).otherwise(traffic_sum / n)
        weight_avg = F.when(n == 0, F.lit(1.0)).otherwise(vweight_sum / n)
        return (F.lit(coef.alpha) * ((occ_max + occ_min) / 2 / c)
                + F.lit(coef.beta) * queue_avg
                + F.lit(coef.gamma) * traffic_avg
                + F.lit(coef.delta) * special_max
                + weight_avg)
    if coef.alpha == 1.0:
        occupancy_term = (occ_max + occ_min) / 2 / c
    else:
        occupancy_term = F.lit(coef.alpha) * (occ_max + occ_min) / 2 / c
    return (occupancy_term
            + F.lit(coef.beta) * queue_sum / n
            + F.lit(coef.gamma) * traffic_sum / n
            + F.lit(coef.delta) * special_max
            + vweight_sum / n)


def scaled_price(demand: Column, coef: DemandCoefficients = DEFAULT_COEFFICIENTS) -> Column:
    """``base * (1 + lam * demand / 10)`` bounded to the coefficient bounds."""
    raw = F.lit(coef.base) * (F.lit(1.0) + F.lit(coef.lam) * demand / 10)
    return clamp(raw, coef.floor, coef.ceiling)


def linear_raw_price(demand: Column, coef: DemandCoefficients = DEFAULT_COEFFICIENTS) -> Column:
    """The scaled price before its bounds, as a constant plus a multiple of the demand."""
    return F.lit(coef.base) + F.lit(coef.lam * coef.base / 10) * demand


def linear_price(demand: Column, coef: DemandCoefficients = DEFAULT_COEFFICIENTS) -> Column:
    """``scaled_price`` in its linear form."""
    return clamp(linear_raw_price(demand, coef), coef.floor, coef.ceiling)
