"""Column expressions shared by batch and streaming jobs (all JVM-side)."""

from lotprice.functions.labels import (
    TRAFFIC_LEVELS,
    VEHICLE_WEIGHTS,
    traffic_level,
    vehicle_weight,
)
from lotprice.functions.pricing import (
    DemandCoefficients,
    clamp,
    demand_score,
    occupancy_ratio,
    safe_capacity,
)
from lotprice.functions.times import (
    day_end,
    day_first_timestamp,
    day_key,
    epoch_seconds,
    year_first_timestamp,
)

__all__ = [
    "TRAFFIC_LEVELS",
    "VEHICLE_WEIGHTS",
    "traffic_level",
    "vehicle_weight",
    "DemandCoefficients",
    "clamp",
    "demand_score",
    "occupancy_ratio",
    "safe_capacity",
    "day_end",
    "day_first_timestamp",
    "day_key",
    "epoch_seconds",
    "year_first_timestamp",
]
