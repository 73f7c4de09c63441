"""Encoders for the two categorical reading fields.

Matching is exact: case, surrounding spaces and Unicode form all matter, so
``High``, `` average`` or ``truck `` are unknown labels and encode to null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Ordinal level of the traffic condition next to the lot.
TRAFFIC_LEVELS = {"low": 1, "average": 2, "high": 3}

# Weight of each vehicle type in the demand score.
VEHICLE_WEIGHTS = {"car": 1.0, "bike": 0.5, "cycle": 0.3, "truck": 1.5}


def _lookup(col: Column, table: dict, cast: str) -> Column:
    expr = None
    for label, code in table.items():
        expr = (F.when(col == label, F.lit(code)) if expr is None
                else expr.when(col == label, F.lit(code)))
    return expr.cast(cast)


def traffic_level(col: Column | str) -> Column:
    """Traffic label -> 1/2/3 (bigint); anything else, null included, -> null."""
    col = F.col(col) if isinstance(col, str) else col
    return _lookup(col, TRAFFIC_LEVELS, "bigint")


def vehicle_weight(col: Column | str) -> Column:
    """Vehicle label -> weight (double); anything else -> null."""
    col = F.col(col) if isinstance(col, str) else col
    return _lookup(col, VEHICLE_WEIGHTS, "double")


def vehicle_weight_decimal(col: Column | str) -> Column:
    """Vehicle weight as DECIMAL(2,1), so sums over many readings are exact."""
    col = F.col(col) if isinstance(col, str) else col
    return _lookup(col, {k: str(v) for k, v in VEHICLE_WEIGHTS.items()}, "decimal(2,1)")


def is_known_traffic(col: Column | str) -> Column:
    col = F.col(col) if isinstance(col, str) else col
    return F.coalesce(col.isin(*TRAFFIC_LEVELS), F.lit(False))


def is_known_vehicle(col: Column | str) -> Column:
    col = F.col(col) if isinstance(col, str) else col
    return F.coalesce(col.isin(*VEHICLE_WEIGHTS), F.lit(False))
