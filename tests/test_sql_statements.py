"""Jobs compared with independent DuckDB statements of what they return."""

import math
import os

import duckdb
import pytest

from lotprice.plans import daily, geography, profiles, quality, readings, running, sql_statements

TABLES = ("lots", "lot_readings")

CASES = {
    "daily_price": (daily.daily_price, sql_statements.DAILY_PRICE_SQL),
    "lot_daily_price": (daily.lot_daily_price, sql_statements.LOT_DAILY_PRICE_SQL),
    "running_price": (running.running_price, sql_statements.RUNNING_PRICE_SQL),
    "prepare_readings": (readings.prepare_readings, sql_statements.PREPARE_READINGS_SQL),
    "rejected_readings": (readings.rejected_readings, sql_statements.REJECTED_READINGS_SQL),
    "ordered_readings": (readings.ordered_readings, sql_statements.ORDERED_READINGS_SQL),
    "busiest_lots_topk": (profiles.busiest_lots_topk, sql_statements.BUSIEST_LOTS_TOPK_SQL),
    "rolling_occupancy_3h": (profiles.rolling_occupancy_3h,
                             sql_statements.ROLLING_OCCUPANCY_3H_SQL),
    "sensor_gaps": (quality.sensor_gaps, sql_statements.SENSOR_GAPS_SQL),
    "capacity_history": (quality.capacity_history, sql_statements.CAPACITY_HISTORY_SQL),
    "congestion_episodes": (quality.congestion_episodes, sql_statements.CONGESTION_EPISODES_SQL),
    "latest_lot_status": (quality.latest_lot_status, sql_statements.LATEST_LOT_STATUS_SQL),
    "nearest_lots": (geography.nearest_lots, sql_statements.NEAREST_LOTS_SQL),
    "competitor_price": (geography.competitor_price, sql_statements.COMPETITOR_PRICE_SQL),
    "lot_seed_prices": (readings.lot_seed_prices, sql_statements.LOT_SEED_PRICES_SQL),
    "first_readings": (readings.first_readings, sql_statements.FIRST_READINGS_SQL),
    "resent_readings": (readings.resent_readings, sql_statements.RESENT_READINGS_SQL),
    "lot_hourly_profile": (profiles.lot_hourly_profile, sql_statements.LOT_HOURLY_PROFILE_SQL),
    "lot_daily_utilization": (profiles.lot_daily_utilization, sql_statements.LOT_DAILY_UTILIZATION_SQL),
    "queue_pressure": (profiles.queue_pressure, sql_statements.QUEUE_PRESSURE_SQL),
    "weekday_hour_profile": (profiles.weekday_hour_profile, sql_statements.WEEKDAY_HOUR_PROFILE_SQL),
    "traffic_vehicle_crosstab": (profiles.traffic_vehicle_crosstab, sql_statements.TRAFFIC_VEHICLE_CROSSTAB_SQL),
    "special_day_uplift": (profiles.special_day_uplift, sql_statements.SPECIAL_DAY_UPLIFT_SQL),
    "overfull_readings": (quality.overfull_readings, sql_statements.OVERFULL_READINGS_SQL),
    "special_day_consistency": (quality.special_day_consistency, sql_statements.SPECIAL_DAY_CONSISTENCY_SQL),
    "lot_activity_summary": (quality.lot_activity_summary, sql_statements.LOT_ACTIVITY_SUMMARY_SQL),
    "stuck_sensors": (quality.stuck_sensors, sql_statements.STUCK_SENSORS_SQL),
    "demand_score": (daily.demand_score, sql_statements.DEMAND_SCORE_SQL),
    "price_series": (daily.price_series, sql_statements.PRICE_SERIES_SQL),
    "daily_stats": (daily.daily_stats, sql_statements.DAILY_STATS_SQL),
    "price_clamp_days": (daily.price_clamp_days, sql_statements.PRICE_CLAMP_DAYS_SQL),
    "vehicle_mix_daily": (profiles.vehicle_mix_daily, sql_statements.VEHICLE_MIX_DAILY_SQL),
    "label_profile": (readings.label_profile, sql_statements.LABEL_PROFILE_SQL),
    "canonical_readings": (readings.canonical_readings, sql_statements.CANONICAL_READINGS_SQL),
    "orphan_readings": (quality.orphan_readings, sql_statements.ORPHAN_READINGS_SQL),
    "capacity_mismatch": (quality.capacity_mismatch, sql_statements.CAPACITY_MISMATCH_SQL),
    "zone_daily_occupancy": (profiles.zone_daily_occupancy, sql_statements.ZONE_DAILY_OCCUPANCY_SQL),
    "zone_daily_price": (profiles.zone_daily_price, sql_statements.ZONE_DAILY_PRICE_SQL),
    "occupancy_anomalies": (profiles.occupancy_anomalies, sql_statements.OCCUPANCY_ANOMALIES_SQL),
    "half_hour_grid": (profiles.half_hour_grid, sql_statements.HALF_HOUR_GRID_SQL),
    "smoothed_lot_price": (profiles.smoothed_lot_price, sql_statements.SMOOTHED_LOT_PRICE_SQL),
}


def canonical(rows):
    def norm(v):
        if isinstance(v, float):
            return "nan" if math.isnan(v) else round(v, 9)
        return v
    return sorted((tuple(norm(v) for v in r) for r in rows), key=repr)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_statement(spark, tables_root, scale, name):
    data_dir = os.path.join(tables_root, scale)
    job, sql = CASES[name]
    con = duckdb.connect()
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{data_dir}/{t}.parquet'")
    got = canonical(job(spark, data_dir).collect())
    expected = canonical(con.sql(sql).fetchall())
    assert got == expected
