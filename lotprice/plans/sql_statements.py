"""DuckDB SQL stating what several jobs return, used by the tests as an
independent statement of the rules. Tables are registered as views under
their own names (``lot_readings``, ``lots`` ...)."""

# Readings once per reading_id, with the day-first event time and the label codes.
READINGS_CTE = r"""
WITH r AS (SELECT DISTINCT ON (reading_id) * FROM lot_readings),
p AS (
  SELECT reading_id, SystemCodeNumber AS lot_id, Capacity, Occupancy, QueueLength,
         IsSpecialDay, VehicleType, TrafficConditionNearby, LastUpdatedDate, LastUpdatedTime,
         CASE WHEN regexp_matches(LastUpdatedDate || ' ' || LastUpdatedTime,
                   '^\d{1,2}-\d{1,2}-\d{4} \d{1,2}:\d{1,2}:\d{1,2}$')
              THEN try_strptime(LastUpdatedDate || ' ' || LastUpdatedTime, '%d-%m-%Y %H:%M:%S')
         END AS ts,
         CAST(CASE TrafficConditionNearby WHEN 'low' THEN 1 WHEN 'average' THEN 2
              WHEN 'high' THEN 3 END AS BIGINT) AS traffic,
         CAST(CASE VehicleType WHEN 'car' THEN 1.0 WHEN 'bike' THEN 0.5 WHEN 'cycle' THEN 0.3
              WHEN 'truck' THEN 1.5 END AS DOUBLE) AS vehicle_weight,
         CAST(CASE VehicleType WHEN 'car' THEN 1.0 WHEN 'bike' THEN 0.5 WHEN 'cycle' THEN 0.3
              WHEN 'truck' THEN 1.5 END AS DECIMAL(2,1)) AS wdec,
         Occupancy / CASE WHEN Capacity = 0 THEN 1 ELSE Capacity END AS ratio
  FROM r),
v AS (
  SELECT * FROM p
  WHERE ts IS NOT NULL AND traffic IS NOT NULL AND wdec IS NOT NULL AND Occupancy IS NOT NULL
    AND Capacity IS NOT NULL AND QueueLength IS NOT NULL AND IsSpecialDay IS NOT NULL)
"""

# Pooled Model 2 per day.
DAILY_PRICE_SQL = READINGS_CTE + r"""
, a AS (
  SELECT CAST(CAST(ts AS DATE) + INTERVAL 1 DAY AS TIMESTAMP) AS t,
         max(Occupancy) AS occ_max, min(Occupancy) AS occ_min, max(Capacity) AS cap,
         CAST(sum(QueueLength) AS BIGINT) AS queue_sum, count(*) AS queue_count,
         CAST(sum(traffic) AS BIGINT) AS traffic_sum, max(IsSpecialDay) AS special_max,
         CAST(sum(wdec) AS DOUBLE) AS vweight_sum
  FROM v GROUP BY 1),
d AS (
  SELECT *, (occ_max + occ_min) / 2 / CASE WHEN cap = 0 THEN 1 ELSE cap END
            + 0.5e0 * queue_sum / queue_count - 3e-1 * traffic_sum / queue_count
            + 2e0 * special_max + vweight_sum / queue_count AS demand
  FROM a)
SELECT t, occ_max, occ_min, cap, queue_sum, queue_count, traffic_sum, special_max, vweight_sum,
       least(greatest(10e0 * (1e0 + 1e-1 * demand / 10e0), 5e0), 20e0) AS price
FROM d
"""

# Model 2 per lot and day.
LOT_DAILY_PRICE_SQL = READINGS_CTE + r"""
, a AS (
  SELECT lot_id, CAST(CAST(ts AS DATE) + INTERVAL 1 DAY AS TIMESTAMP) AS t,
         max(Occupancy) AS occ_max, min(Occupancy) AS occ_min, max(Capacity) AS cap,
         sum(QueueLength) AS queue_sum, count(*) AS n, sum(traffic) AS traffic_sum,
         max(IsSpecialDay) AS special_max, CAST(sum(wdec) AS DOUBLE) AS vweight_sum
  FROM v WHERE lot_id IS NOT NULL GROUP BY 1, 2),
d AS (
  SELECT lot_id, t, n AS readings,
         (occ_max + occ_min) / 2 / CASE WHEN cap = 0 THEN 1 ELSE cap END
         + 0.5e0 * queue_sum / n - 3e-1 * traffic_sum / n + 2e0 * special_max
         + vweight_sum / n AS demand
  FROM a)
SELECT lot_id, t, readings, demand, least(greatest(10e0 + 1e-1 * demand, 5e0), 20e0) AS price
FROM d
"""

# Model 1 as a recursive walk that clamps at every step.
RUNNING_WALK_CTE = READINGS_CTE.replace("WITH r AS", "WITH RECURSIVE r AS", 1) + r"""
, o AS (
  SELECT reading_id, lot_id, ts,
         2e0 * Occupancy / CASE WHEN Capacity = 0 THEN 1 ELSE Capacity END AS step,
         row_number() OVER (PARTITION BY lot_id ORDER BY ts, reading_id) AS k
  FROM p WHERE lot_id IS NOT NULL AND ts IS NOT NULL),
walk AS (
  SELECT lot_id, k, reading_id, ts,
         CASE WHEN step IS NULL THEN 5e0 ELSE least(greatest(10e0 + step, 5e0), 50e0) END AS price
  FROM o WHERE k = 1
  UNION ALL
  SELECT o.lot_id, o.k, o.reading_id, o.ts,
         CASE WHEN o.step IS NULL THEN 5e0
              ELSE least(greatest(w.price + o.step, 5e0), 50e0) END
  FROM walk w JOIN o ON o.lot_id = w.lot_id AND o.k = w.k + 1)
"""

RUNNING_PRICE_SQL = RUNNING_WALK_CTE + r"""
SELECT reading_id, lot_id, ts, price FROM walk
"""

# Encoded labels per reading.
ENCODE_FEATURES_SQL = READINGS_CTE + r"""
SELECT reading_id, TrafficConditionNearby, traffic, VehicleType, vehicle_weight FROM p
"""

# Day-first event time per reading.
PARSE_EVENT_TIME_SQL = READINGS_CTE + r"""
SELECT reading_id, LastUpdatedDate, LastUpdatedTime, ts, ts IS NOT NULL AS ok FROM p
"""

# Occupancy ratio per reading.
OCCUPANCY_RATIO_SQL = READINGS_CTE + r"""
SELECT reading_id, Occupancy, Capacity, ratio FROM p
"""

# Prepared readings.
PREPARE_READINGS_SQL = READINGS_CTE + r"""
SELECT reading_id, lot_id, ts, Capacity AS capacity, Occupancy AS occupancy,
       QueueLength AS queue_length, traffic, vehicle_weight, IsSpecialDay AS is_special_day
FROM p
"""

# First failed check per reading.
REJECTED_READINGS_SQL = READINGS_CTE + r"""
SELECT reading_id,
       CASE WHEN lot_id IS NULL THEN 'no_lot' WHEN ts IS NULL THEN 'bad_time'
            WHEN traffic IS NULL THEN 'bad_traffic' WHEN wdec IS NULL THEN 'bad_vehicle'
            ELSE 'missing_value' END AS reason
FROM p
WHERE lot_id IS NULL OR ts IS NULL OR traffic IS NULL OR wdec IS NULL OR Capacity IS NULL
   OR Occupancy IS NULL OR QueueLength IS NULL OR IsSpecialDay IS NULL
"""

# Distinct lots with the seed price.
LOT_SEED_PRICES_SQL = r"""
SELECT DISTINCT SystemCodeNumber AS lot_id, 10e0 AS price FROM lot_readings
WHERE SystemCodeNumber IS NOT NULL
"""

# Readings in event-time order.
ORDERED_READINGS_SQL = READINGS_CTE + r"""
SELECT row_number() OVER (ORDER BY ts ASC NULLS LAST, reading_id) - 1 AS position,
       reading_id, lot_id, ts FROM p
"""

# Five earliest readings.
FIRST_READINGS_SQL = READINGS_CTE + r"""
SELECT row_number() OVER (ORDER BY ts, reading_id) - 1 AS position, reading_id, lot_id, ts,
       Occupancy, Capacity
FROM p WHERE ts IS NOT NULL ORDER BY ts, reading_id LIMIT 5
"""

# Re-sent copies under new ids.
RESENT_READINGS_SQL = READINGS_CTE + r"""
SELECT min(reading_id) AS kept_id, SystemCodeNumber AS lot_id, LastUpdatedDate, LastUpdatedTime,
       count(*) AS copies
FROM r
GROUP BY SystemCodeNumber, Capacity, Occupancy, VehicleType, TrafficConditionNearby, QueueLength,
         IsSpecialDay, LastUpdatedDate, LastUpdatedTime
HAVING count(*) >= 2
"""

# Per lot and hour of day.
LOT_HOURLY_PROFILE_SQL = READINGS_CTE + r"""
SELECT lot_id, CAST(hour(ts) AS INTEGER) AS hour, count(*) AS readings, avg(ratio) AS mean_ratio,
       max(ratio) AS max_ratio
FROM p WHERE lot_id IS NOT NULL AND ts IS NOT NULL AND Occupancy IS NOT NULL
   AND Capacity IS NOT NULL
GROUP BY 1, 2
"""

# Per lot and day utilisation.
LOT_DAILY_UTILIZATION_SQL = READINGS_CTE + r"""
SELECT lot_id, CAST(ts AS DATE) AS day, count(*) AS readings, avg(ratio) AS mean_ratio,
       max(ratio) AS peak_ratio, count(*) FILTER (WHERE ratio >= 0.9) / count(*) AS full_share,
       max(QueueLength) AS queue_max
FROM p WHERE lot_id IS NOT NULL AND ts IS NOT NULL AND Occupancy IS NOT NULL
   AND Capacity IS NOT NULL
GROUP BY 1, 2
"""

# Queueing per lot and day.
QUEUE_PRESSURE_SQL = READINGS_CTE + r"""
SELECT lot_id, CAST(ts AS DATE) AS day, count(*) AS readings,
       count(*) FILTER (WHERE QueueLength > 0) AS queued,
       count(*) FILTER (WHERE QueueLength > 0) / count(*) AS queued_share,
       max(QueueLength) AS max_queue, avg(QueueLength) AS mean_queue
FROM p WHERE lot_id IS NOT NULL AND ts IS NOT NULL AND QueueLength IS NOT NULL
GROUP BY 1, 2
"""

# City-wide weekday and hour profile.
WEEKDAY_HOUR_PROFILE_SQL = READINGS_CTE + r"""
SELECT CAST(isodow(ts) AS INTEGER) AS weekday, CAST(hour(ts) AS INTEGER) AS hour,
       count(*) AS readings, avg(ratio) AS mean_ratio,
       count(*) FILTER (WHERE ratio >= 0.9) / count(*) AS p_full
FROM p WHERE ts IS NOT NULL AND Occupancy IS NOT NULL AND Capacity IS NOT NULL
GROUP BY 1, 2
"""

# Traffic by vehicle cross table.
TRAFFIC_VEHICLE_CROSSTAB_SQL = READINGS_CTE + r"""
SELECT TrafficConditionNearby AS traffic, VehicleType AS vehicle, count(*) AS readings,
       avg(ratio) AS mean_ratio, avg(QueueLength) AS mean_queue
FROM p WHERE Occupancy IS NOT NULL AND Capacity IS NOT NULL AND traffic IS NOT NULL
   AND wdec IS NOT NULL
GROUP BY 1, 2
"""

# Special-day uplift per lot.
SPECIAL_DAY_UPLIFT_SQL = READINGS_CTE + r"""
SELECT lot_id, count(*) FILTER (WHERE IsSpecialDay = 1) AS special_readings,
       count(*) FILTER (WHERE IsSpecialDay = 0) AS normal_readings,
       avg(ratio) FILTER (WHERE IsSpecialDay = 1) AS special_mean,
       avg(ratio) FILTER (WHERE IsSpecialDay = 0) AS normal_mean,
       avg(ratio) FILTER (WHERE IsSpecialDay = 1) - avg(ratio) FILTER (WHERE IsSpecialDay = 0)
         AS uplift
FROM p WHERE lot_id IS NOT NULL AND Occupancy IS NOT NULL AND Capacity IS NOT NULL
   AND IsSpecialDay IS NOT NULL
GROUP BY 1
HAVING count(*) FILTER (WHERE IsSpecialDay = 1) > 0 AND count(*) FILTER (WHERE IsSpecialDay = 0) > 0
"""

# Ten busiest lots per day.
BUSIEST_LOTS_TOPK_SQL = READINGS_CTE + r"""
, d AS (
  SELECT CAST(ts AS DATE) AS day, lot_id, avg(ratio) AS mean_ratio, count(*) AS readings
  FROM p WHERE lot_id IS NOT NULL AND ts IS NOT NULL AND Occupancy IS NOT NULL
     AND Capacity IS NOT NULL
  GROUP BY 1, 2),
k AS (SELECT *, row_number() OVER (PARTITION BY day ORDER BY round(mean_ratio, 12) DESC, lot_id)
             AS rank
      FROM d)
SELECT day, CAST(rank AS INTEGER) AS rank, lot_id, mean_ratio, readings FROM k WHERE rank <= 10
"""

# Over-full and negative readings per lot.
OVERFULL_READINGS_SQL = READINGS_CTE + r"""
SELECT lot_id, count(*) AS readings,
       count(*) FILTER (WHERE Capacity > 0 AND Occupancy > Capacity) AS overfull,
       count(*) FILTER (WHERE Occupancy < 0) AS negative,
       max(Occupancy - Capacity) FILTER (WHERE Capacity > 0 AND Occupancy > Capacity) AS max_excess
FROM p WHERE lot_id IS NOT NULL AND Occupancy IS NOT NULL AND Capacity IS NOT NULL
GROUP BY 1
HAVING count(*) FILTER (WHERE Capacity > 0 AND Occupancy > Capacity) > 0
    OR count(*) FILTER (WHERE Occupancy < 0) > 0
"""

# Latest reading per lot.
LATEST_LOT_STATUS_SQL = READINGS_CTE + r"""
SELECT lot_id, reading_id, ts, Occupancy, Capacity, QueueLength
FROM (SELECT *, row_number() OVER (PARTITION BY lot_id ORDER BY ts DESC, reading_id DESC) AS k
      FROM p WHERE lot_id IS NOT NULL AND ts IS NOT NULL)
WHERE k = 1
"""

# Special-day flag consistency per day.
SPECIAL_DAY_CONSISTENCY_SQL = READINGS_CTE + r"""
, d AS (
  SELECT CAST(ts AS DATE) AS day, count(*) AS readings,
         count(*) FILTER (WHERE IsSpecialDay = 1) AS flagged,
         count(*) FILTER (WHERE IsSpecialDay = 0) AS unflagged
  FROM p WHERE ts IS NOT NULL GROUP BY 1)
SELECT day, readings, flagged, unflagged, readings - flagged - unflagged AS other,
       CASE WHEN flagged > unflagged THEN 1 WHEN flagged < unflagged THEN 0 END AS majority,
       least(flagged, unflagged) AS disagreeing
FROM d
"""

# Coverage per lot.
LOT_ACTIVITY_SUMMARY_SQL = READINGS_CTE + r"""
SELECT lot_id, count(*) AS readings, min(ts) AS first_ts, max(ts) AS last_ts,
       count(DISTINCT CAST(ts AS DATE)) AS active_days,
       count(*) FILTER (WHERE ts IS NULL OR traffic IS NULL OR wdec IS NULL OR Capacity IS NULL
                        OR Occupancy IS NULL OR QueueLength IS NULL OR IsSpecialDay IS NULL)
         AS unpriceable
FROM p WHERE lot_id IS NOT NULL GROUP BY 1
"""

# Consecutive same-day readings more than two hours apart.
SENSOR_GAPS_SQL = READINGS_CTE + r"""
, o AS (
  SELECT lot_id, ts, lag(ts) OVER (PARTITION BY lot_id ORDER BY ts, reading_id) AS prev
  FROM p WHERE lot_id IS NOT NULL AND ts IS NOT NULL)
SELECT lot_id, prev AS gap_start, ts AS gap_end,
       CAST(epoch(ts) - epoch(prev) AS BIGINT) AS gap_seconds
FROM o WHERE prev IS NOT NULL AND CAST(prev AS DATE) = CAST(ts AS DATE)
  AND epoch(ts) - epoch(prev) > 7200
"""

# Runs of a repeated occupancy of six or more readings.
STUCK_SENSORS_SQL = READINGS_CTE + r"""
, o AS (
  SELECT lot_id, reading_id, ts, Occupancy,
         lag(Occupancy) OVER (PARTITION BY lot_id ORDER BY ts, reading_id) AS prev
  FROM p WHERE lot_id IS NOT NULL AND ts IS NOT NULL),
g AS (
  SELECT *, sum(CASE WHEN Occupancy IS NOT NULL AND prev IS NOT NULL AND Occupancy = prev
                     THEN 0 ELSE 1 END)
              OVER (PARTITION BY lot_id ORDER BY ts, reading_id) AS run
  FROM o)
SELECT lot_id, arg_min(reading_id, (ts, reading_id)) AS first_reading_id, min(ts) AS run_start,
       max(ts) AS run_end, count(*) AS readings, any_value(Occupancy) AS occupancy
FROM g WHERE Occupancy IS NOT NULL GROUP BY lot_id, run HAVING count(*) >= 6
"""

# Runs of congested readings.
CONGESTION_EPISODES_SQL = READINGS_CTE + r"""
, o AS (
  SELECT lot_id, reading_id, ts, ratio, QueueLength, ratio >= 0.9 AS c,
         lag(ratio >= 0.9) OVER (PARTITION BY lot_id ORDER BY ts, reading_id) AS pc
  FROM p WHERE lot_id IS NOT NULL AND ts IS NOT NULL AND Occupancy IS NOT NULL
     AND Capacity IS NOT NULL),
g AS (
  SELECT *, sum(CASE WHEN pc IS NOT NULL AND c = pc THEN 0 ELSE 1 END)
              OVER (PARTITION BY lot_id ORDER BY ts, reading_id) AS run
  FROM o)
SELECT lot_id, arg_min(reading_id, (ts, reading_id)) AS first_reading_id, min(ts) AS start_ts,
       max(ts) AS end_ts, count(*) AS readings, max(ratio) AS peak_ratio,
       max(QueueLength) AS max_queue
FROM g WHERE c GROUP BY lot_id, run
"""

# Capacity periods per lot.
CAPACITY_HISTORY_SQL = READINGS_CTE + r"""
, o AS (
  SELECT lot_id, reading_id, ts, Capacity,
         lag(Capacity) OVER (PARTITION BY lot_id ORDER BY ts, reading_id) AS prev
  FROM p WHERE lot_id IS NOT NULL AND ts IS NOT NULL AND Capacity IS NOT NULL),
g AS (
  SELECT *, sum(CASE WHEN prev IS NOT NULL AND Capacity = prev THEN 0 ELSE 1 END)
              OVER (PARTITION BY lot_id ORDER BY ts, reading_id) AS run
  FROM o),
r2 AS (
  SELECT lot_id, run, any_value(Capacity) AS capacity, min(ts) AS valid_from,
         max(ts) AS last_seen, count(*) AS readings
  FROM g GROUP BY lot_id, run)
SELECT lot_id, run AS version, capacity, valid_from, last_seen,
       lead(valid_from) OVER (PARTITION BY lot_id ORDER BY run) AS valid_to, readings
FROM r2
"""

# Three-hour trailing mean ratio per reading.
ROLLING_OCCUPANCY_3H_SQL = READINGS_CTE + r"""
, o AS (
  SELECT reading_id, lot_id, ts, ratio FROM p
  WHERE lot_id IS NOT NULL AND ts IS NOT NULL AND Occupancy IS NOT NULL AND Capacity IS NOT NULL)
SELECT a.reading_id, a.lot_id, a.ts, count(*) AS window_readings, avg(b.ratio) AS mean_ratio_3h
FROM o a JOIN o b ON a.lot_id = b.lot_id AND b.ts <= a.ts AND b.ts > a.ts - INTERVAL 3 HOUR
GROUP BY a.reading_id, a.lot_id, a.ts
"""

# Per-lot daily Model 2 terms.
DEMAND_SCORE_SQL = READINGS_CTE + r"""
, a AS (
  SELECT lot_id, CAST(CAST(ts AS DATE) + INTERVAL 1 DAY AS TIMESTAMP) AS t,
         max(Occupancy) AS occ_max, min(Occupancy) AS occ_min, max(Capacity) AS cap,
         sum(QueueLength) AS queue_sum, count(*) AS n, sum(traffic) AS traffic_sum,
         max(IsSpecialDay) AS special_max, CAST(sum(wdec) AS DOUBLE) AS vweight_sum
  FROM v WHERE lot_id IS NOT NULL GROUP BY 1, 2),
d AS (
  SELECT lot_id, t,
         1e0 * (occ_max + occ_min) / 2 / CASE WHEN cap = 0 THEN 1 ELSE cap END AS occupancy_term,
         0.5e0 * (queue_sum / n) AS queue_term, -3e-1 * (traffic_sum / n) AS traffic_term,
         2e0 * special_max AS special_term, vweight_sum / n AS vehicle_term
  FROM a)
SELECT *, occupancy_term + queue_term + traffic_term + special_term + vehicle_term AS demand FROM d
"""

# Positions of the pooled daily price series.
PRICE_SERIES_SQL = READINGS_CTE + r"""
, a AS (
  SELECT CAST(CAST(ts AS DATE) + INTERVAL 1 DAY AS TIMESTAMP) AS t,
         max(Occupancy) AS occ_max, min(Occupancy) AS occ_min, max(Capacity) AS cap,
         sum(QueueLength) AS queue_sum, count(*) AS n, sum(traffic) AS traffic_sum,
         max(IsSpecialDay) AS special_max, CAST(sum(wdec) AS DOUBLE) AS vweight_sum
  FROM v GROUP BY 1),
d AS (
  SELECT t, (occ_max + occ_min) / 2 / CASE WHEN cap = 0 THEN 1 ELSE cap END
            + 0.5e0 * queue_sum / n - 3e-1 * traffic_sum / n + 2e0 * special_max
            + vweight_sum / n AS demand
  FROM a)
SELECT row_number() OVER (ORDER BY t) AS position, t,
       least(greatest(10e0 + 1e-1 * demand, 5e0), 20e0) AS price
FROM d
"""

# Nearest three registered lots.
NEAREST_LOTS_SQL = r"""
WITH l AS (SELECT SystemCodeNumber AS id, radians(Latitude) AS la, radians(Longitude) AS lo
           FROM lots WHERE Latitude IS NOT NULL AND Longitude IS NOT NULL),
d AS (
  SELECT a.id AS lot_id, b.id AS neighbour_id,
         2 * 6371.0 * asin(least(1.0, sqrt(pow(sin((b.la - a.la) / 2), 2)
           + cos(a.la) * cos(b.la) * pow(sin((b.lo - a.lo) / 2), 2)))) AS distance_km
  FROM l a JOIN l b ON a.id <> b.id),
r AS (SELECT *, row_number() OVER (PARTITION BY lot_id ORDER BY distance_km, neighbour_id) AS rank
      FROM d)
SELECT lot_id, CAST(rank AS INTEGER) AS rank, neighbour_id, distance_km FROM r WHERE rank <= 3
"""

# Daily aggregates with midrange and means.
DAILY_STATS_SQL = READINGS_CTE + r"""
SELECT CAST(CAST(ts AS DATE) + INTERVAL 1 DAY AS TIMESTAMP) AS t,
       max(Occupancy) AS occ_max, min(Occupancy) AS occ_min, max(Capacity) AS cap,
       CAST(sum(QueueLength) AS BIGINT) AS queue_sum, count(*) AS queue_count,
       CAST(sum(traffic) AS BIGINT) AS traffic_sum, max(IsSpecialDay) AS special_max,
       CAST(sum(wdec) AS DOUBLE) AS vweight_sum,
       (max(Occupancy) + min(Occupancy)) / 2 AS midrange,
       sum(QueueLength) / count(*) AS queue_avg, sum(traffic) / count(*) AS traffic_avg,
       CAST(sum(wdec) AS DOUBLE) / count(*) AS vweight_avg
FROM v GROUP BY 1
"""

# Pooled daily price with alternative coefficients.
CUSTOM_PRICER_SQL = READINGS_CTE + r"""
, a AS (
  SELECT CAST(CAST(ts AS DATE) + INTERVAL 1 DAY AS TIMESTAMP) AS t,
         max(Occupancy) AS occ_max, min(Occupancy) AS occ_min, max(Capacity) AS cap,
         sum(QueueLength) AS queue_sum, count(*) AS n, sum(traffic) AS traffic_sum,
         max(IsSpecialDay) AS special_max, CAST(sum(wdec) AS DOUBLE) AS vweight_sum
  FROM v GROUP BY 1),
d AS (
  SELECT t, 1.5e0 * (occ_max + occ_min) / 2 / CASE WHEN cap = 0 THEN 1 ELSE cap END
            + 0.25e0 * queue_sum / n - 0.5e0 * traffic_sum / n + 3e0 * special_max
            + vweight_sum / n AS demand
  FROM a)
SELECT t, demand, least(greatest(8e0 * (1e0 + 2e-1 * demand / 10e0), 4e0), 20e0) AS price FROM d
"""

# Per-lot daily prices that hit a bound.
PRICE_CLAMP_DAYS_SQL = READINGS_CTE + r"""
, a AS (
  SELECT lot_id, CAST(CAST(ts AS DATE) + INTERVAL 1 DAY AS TIMESTAMP) AS t,
         max(Occupancy) AS occ_max, min(Occupancy) AS occ_min, max(Capacity) AS cap,
         sum(QueueLength) AS queue_sum, count(*) AS n, sum(traffic) AS traffic_sum,
         max(IsSpecialDay) AS special_max, CAST(sum(wdec) AS DOUBLE) AS vweight_sum
  FROM v WHERE lot_id IS NOT NULL GROUP BY 1, 2),
d AS (
  SELECT lot_id, t, 10e0 + 1e-1 * ((occ_max + occ_min) / 2 / CASE WHEN cap = 0 THEN 1 ELSE cap END
            + 0.5e0 * queue_sum / n - 3e-1 * traffic_sum / n + 2e0 * special_max
            + vweight_sum / n) AS raw_price
  FROM a)
SELECT lot_id, t, raw_price, CASE WHEN raw_price < 5 THEN 'floor' ELSE 'ceiling' END AS bound
FROM d WHERE raw_price < 5 OR raw_price > 20
"""

# Vehicle mix per lot and day.
VEHICLE_MIX_DAILY_SQL = READINGS_CTE + r"""
SELECT lot_id, CAST(ts AS DATE) AS day,
       count(*) FILTER (WHERE VehicleType = 'car') AS cars,
       count(*) FILTER (WHERE VehicleType = 'bike') AS bikes,
       count(*) FILTER (WHERE VehicleType = 'cycle') AS cycles,
       count(*) FILTER (WHERE VehicleType = 'truck') AS trucks,
       count(*) FILTER (WHERE wdec IS NULL) AS other,
       CAST(sum(wdec) AS DOUBLE) / count(wdec) AS mean_weight
FROM p WHERE lot_id IS NOT NULL AND ts IS NOT NULL GROUP BY 1, 2
"""

# Spellings of the label columns.
LABEL_PROFILE_SQL = READINGS_CTE + r"""
, l AS (
  SELECT 'TrafficConditionNearby' AS column_name, TrafficConditionNearby AS value,
         TrafficConditionNearby IN ('low', 'average', 'high') AS ok FROM r
  UNION ALL
  SELECT 'VehicleType', VehicleType, VehicleType IN ('car', 'bike', 'cycle', 'truck') FROM r)
SELECT column_name, value, count(*) AS readings, coalesce(any_value(ok), false) AS accepted,
       lower(regexp_replace(value, '^\s+|\s+$', '', 'g')) AS normalized
FROM l GROUP BY column_name, value
"""

# Deduplicated readings.
CANONICAL_READINGS_SQL = r"""
SELECT min(reading_id) AS reading_id, SystemCodeNumber, Capacity, Occupancy, VehicleType,
       TrafficConditionNearby, QueueLength, IsSpecialDay, LastUpdatedDate, LastUpdatedTime
FROM lot_readings
GROUP BY SystemCodeNumber, Capacity, Occupancy, VehicleType, TrafficConditionNearby,
         QueueLength, IsSpecialDay, LastUpdatedDate, LastUpdatedTime
"""

# Reading codes missing from the register.
ORPHAN_READINGS_SQL = READINGS_CTE + r"""
, c AS (SELECT SystemCodeNumber AS raw_code, count(*) AS readings FROM r GROUP BY 1)
SELECT raw_code, readings,
       (SELECT min(l.SystemCodeNumber) FROM lots l
        WHERE upper(trim(l.SystemCodeNumber)) = upper(trim(c.raw_code))) AS matched_code
FROM c WHERE raw_code IS NULL OR raw_code NOT IN (SELECT SystemCodeNumber FROM lots)
"""

# Capacities reported against the register.
CAPACITY_MISMATCH_SQL = READINGS_CTE + r"""
, j AS (
  SELECT l.SystemCodeNumber AS lot_id, l.Capacity AS register_capacity, r.Capacity AS cap
  FROM r JOIN lots l ON r.SystemCodeNumber = l.SystemCodeNumber WHERE r.Capacity IS NOT NULL)
SELECT lot_id, any_value(register_capacity) AS register_capacity,
       list_sort(list_distinct(list(cap))) AS reported,
       count(*) FILTER (WHERE register_capacity IS NULL OR cap <> register_capacity) AS mismatched,
       count(*) AS readings
FROM j GROUP BY lot_id
HAVING any_value(register_capacity) IS NULL
    OR count(*) FILTER (WHERE cap <> register_capacity) > 0
"""

# Per zone and day load.
ZONE_DAILY_OCCUPANCY_SQL = READINGS_CTE + r"""
, j AS (SELECT p.*, l.Zone FROM p JOIN lots l ON p.lot_id = l.SystemCodeNumber
        WHERE ts IS NOT NULL AND Occupancy IS NOT NULL AND p.Capacity IS NOT NULL
          AND l.Zone IS NOT NULL)
SELECT Zone AS zone, CAST(ts AS DATE) AS day, count(DISTINCT lot_id) AS lots,
       count(*) AS readings, CAST(sum(Occupancy) AS BIGINT) AS occupancy_sum,
       CAST(sum(Capacity) AS BIGINT) AS capacity_sum,
       CASE WHEN sum(Capacity) <> 0 THEN sum(Occupancy) / sum(Capacity) END AS load
FROM j GROUP BY 1, 2
"""

# Model 2 per zone and day.
ZONE_DAILY_PRICE_SQL = READINGS_CTE + r"""
, a AS (
  SELECT l.Zone AS zone, CAST(CAST(ts AS DATE) + INTERVAL 1 DAY AS TIMESTAMP) AS t,
         max(Occupancy) AS occ_max, min(Occupancy) AS occ_min, max(v.Capacity) AS cap,
         sum(QueueLength) AS queue_sum, count(*) AS n, sum(traffic) AS traffic_sum,
         max(IsSpecialDay) AS special_max, CAST(sum(wdec) AS DOUBLE) AS vweight_sum
  FROM v JOIN lots l ON v.lot_id = l.SystemCodeNumber WHERE l.Zone IS NOT NULL GROUP BY 1, 2),
d AS (
  SELECT zone, t, n AS readings,
         (occ_max + occ_min) / 2 / CASE WHEN cap = 0 THEN 1 ELSE cap END
         + 0.5e0 * queue_sum / n - 3e-1 * traffic_sum / n + 2e0 * special_max
         + vweight_sum / n AS demand
  FROM a)
SELECT zone, t, readings, demand, least(greatest(10e0 + 1e-1 * demand, 5e0), 20e0) AS price
FROM d
"""

# Readings far from their lot's usual ratio at that hour.
OCCUPANCY_ANOMALIES_SQL = READINGS_CTE + r"""
, o AS (SELECT reading_id, lot_id, ts, ratio, hour(ts) AS h FROM p
        WHERE lot_id IS NOT NULL AND ts IS NOT NULL AND Occupancy IS NOT NULL
          AND Capacity IS NOT NULL),
s AS (SELECT lot_id, h, count(*) AS n, avg(ratio) AS m, stddev_pop(ratio) AS sd
      FROM o GROUP BY 1, 2)
SELECT o.reading_id, o.lot_id, o.ts, o.ratio, (o.ratio - s.m) / s.sd AS z
FROM o JOIN s USING (lot_id, h)
WHERE s.n >= 10 AND s.sd > 0 AND abs(o.ratio - s.m) > 3 * s.sd
"""

# Approximate distinct lots per day, stated exactly.
APPROX_ACTIVE_LOTS_DAILY_SQL = READINGS_CTE + r"""
SELECT CAST(ts AS DATE) AS day, count(DISTINCT lot_id) AS active_lots
FROM p WHERE lot_id IS NOT NULL AND ts IS NOT NULL GROUP BY 1
"""

# Pooled daily price over the feed's first deliveries.
FEED_BACKFILL_DAILY_PRICE_SQL = r"""
WITH f AS (
  SELECT * FROM feature_stream
  QUALIFY row_number() OVER (PARTITION BY reading_id ORDER BY received_at) = 1),
v AS (
  SELECT *, CASE WHEN regexp_matches(Timestamp, '^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$')
                 THEN try_strptime(Timestamp, '%Y-%m-%d %H:%M:%S') END AS ts
  FROM f),
a AS (
  SELECT CAST(CAST(ts AS DATE) + INTERVAL 1 DAY AS TIMESTAMP) AS t, count(*) AS queue_count,
         max(Occupancy) AS occ_max, min(Occupancy) AS occ_min, max(Capacity) AS cap,
         CAST(sum(QueueLength) AS BIGINT) AS queue_sum, CAST(sum(Traffic) AS BIGINT) AS traffic_sum,
         max(IsSpecialDay) AS special_max,
         CAST(sum(CAST(VehicleWeight AS DECIMAL(20,10))) AS DOUBLE) AS vweight_sum
  FROM v WHERE ts IS NOT NULL AND Occupancy IS NOT NULL AND Capacity IS NOT NULL
    AND QueueLength IS NOT NULL AND Traffic IS NOT NULL AND IsSpecialDay IS NOT NULL
    AND VehicleWeight IS NOT NULL
  GROUP BY 1)
SELECT t, queue_count, occ_max, occ_min, cap, queue_sum, traffic_sum, special_max, vweight_sum,
       least(greatest(10e0 * (1e0 + 1e-1 * ((occ_max + occ_min) / 2
         / CASE WHEN cap = 0 THEN 1 ELSE cap END + 0.5e0 * queue_sum / queue_count
         - 3e-1 * traffic_sum / queue_count + 2e0 * special_max + vweight_sum / queue_count)
         / 10e0), 5e0), 20e0) AS price
FROM a
"""

# Validity intervals of postings.
PRICE_POSTING_HISTORY_SQL = r"""
WITH p AS (SELECT DISTINCT ON (posting_id) * FROM price_postings)
SELECT posting_id, SystemCodeNumber AS lot_id, price_date, price,
       row_number() OVER w AS version, CAST(posted_at AT TIME ZONE 'UTC' AS TIMESTAMP) AS valid_from,
       CAST(lead(posted_at) OVER w AT TIME ZONE 'UTC' AS TIMESTAMP) AS valid_to,
       lead(posted_at) OVER w IS NULL AS is_current
FROM p WINDOW w AS (PARTITION BY SystemCodeNumber, price_date ORDER BY posted_at, posting_id)
"""

# First time each lot's running price reached the ceiling.
CEILING_TIME_SQL = RUNNING_WALK_CTE + r"""
SELECT lot_id, count(*) AS readings, min(ts) FILTER (WHERE price = 50) AS first_ceiling_ts,
       min(k) FILTER (WHERE price = 50) AS readings_to_ceiling,
       count(*) FILTER (WHERE price = 50) / count(*) AS ceiling_share
FROM walk GROUP BY lot_id
"""

# Daily open, close, low and high of the running price.
RUNNING_PRICE_DAILY_SUMMARY_SQL = RUNNING_WALK_CTE + r"""
SELECT lot_id, CAST(ts AS DATE) AS day, arg_min(price, k) AS open, arg_max(price, k) AS close,
       min(price) AS low, max(price) AS high, count(*) AS readings,
       count(*) FILTER (WHERE price = 50) AS at_ceiling
FROM walk GROUP BY 1, 2
"""

# Both models in one table.
COMBINED_PRICES_SQL = RUNNING_WALK_CTE + r"""
, a AS (
  SELECT CAST(CAST(ts AS DATE) + INTERVAL 1 DAY AS TIMESTAMP) AS t,
         max(Occupancy) AS occ_max, min(Occupancy) AS occ_min, max(Capacity) AS cap,
         sum(QueueLength) AS queue_sum, count(*) AS n, sum(traffic) AS traffic_sum,
         max(IsSpecialDay) AS special_max, CAST(sum(wdec) AS DOUBLE) AS vweight_sum
  FROM v GROUP BY 1)
SELECT 'running' AS model, lot_id, reading_id, ts AS t, price FROM walk
UNION ALL
SELECT 'daily', NULL, NULL, t,
       least(greatest(10e0 * (1e0 + 1e-1 * ((occ_max + occ_min) / 2
         / CASE WHEN cap = 0 THEN 1 ELSE cap END + 0.5e0 * queue_sum / n - 3e-1 * traffic_sum / n
         + 2e0 * special_max + vweight_sum / n) / 10e0), 5e0), 20e0)
FROM a
"""

# The posting in force per lot and date, and the per-lot model price per date.
_POSTED_AND_MODEL_CTE = LOT_DAILY_PRICE_SQL.replace(
    "SELECT lot_id, t, readings, demand, least(greatest(10e0 + 1e-1 * demand, 5e0), 20e0) AS price\nFROM d",
    """, m AS (SELECT lot_id, CAST(t - INTERVAL 1 DAY AS DATE) AS price_date,
                  least(greatest(10e0 + 1e-1 * demand, 5e0), 20e0) AS model_price FROM d),
pp AS (SELECT DISTINCT ON (posting_id) * FROM price_postings),
po AS (SELECT SystemCodeNumber AS lot_id, price_date,
              arg_max(posting_id, (posted_at, posting_id)) AS posting_id
       FROM pp GROUP BY 1, 2),
pf AS (SELECT po.lot_id, po.price_date, pp.price, pp.channel,
              CAST(pp.posted_at AT TIME ZONE 'UTC' AS TIMESTAMP) AS posted_at
       FROM po JOIN pp USING (posting_id))""")

# Prices in force after merging the model prices.
CURRENT_PRICE_UPSERT_SQL = _POSTED_AND_MODEL_CTE + r"""
SELECT coalesce(m.lot_id, pf.lot_id) AS lot_id, coalesce(m.price_date, pf.price_date) AS price_date,
       CASE WHEN m.lot_id IS NOT NULL THEN m.model_price ELSE pf.price END AS price,
       CASE WHEN m.lot_id IS NOT NULL THEN 'model' ELSE pf.channel END AS source,
       CASE WHEN m.lot_id IS NOT NULL THEN NULL ELSE pf.posted_at END AS posted_at
FROM m FULL OUTER JOIN pf ON m.lot_id = pf.lot_id AND m.price_date = pf.price_date
"""

# Posted price against model price.
POSTED_VS_MODEL_PRICE_SQL = _POSTED_AND_MODEL_CTE + r"""
SELECT coalesce(m.lot_id, pf.lot_id) AS lot_id, coalesce(m.price_date, pf.price_date) AS price_date,
       pf.price AS posted_price, m.model_price, pf.price - m.model_price AS diff,
       CASE WHEN pf.lot_id IS NULL THEN 'no_posting' WHEN m.lot_id IS NULL THEN 'no_model'
            WHEN pf.price IS NULL OR pf.price < 5 OR pf.price > 20 THEN 'invalid'
            WHEN abs(pf.price - m.model_price) > 0.5 THEN 'diverges' ELSE 'ok' END AS status
FROM m FULL OUTER JOIN pf ON m.lot_id = pf.lot_id AND m.price_date = pf.price_date
"""

# Mean price of lots within 500 m on the same day.
COMPETITOR_PRICE_SQL = LOT_DAILY_PRICE_SQL.replace(
    "SELECT lot_id, t, readings, demand, least(greatest(10e0 + 1e-1 * demand, 5e0), 20e0) AS price\nFROM d",
    """, q AS (SELECT d.lot_id, d.t, least(greatest(10e0 + 1e-1 * demand, 5e0), 20e0) AS own_price,
                  radians(l.Latitude) AS la, radians(l.Longitude) AS lo
           FROM d JOIN lots l ON d.lot_id = l.SystemCodeNumber
           WHERE l.Latitude IS NOT NULL AND l.Longitude IS NOT NULL),
pr AS (SELECT a.lot_id, a.t, b.own_price AS other
       FROM q a JOIN q b ON a.t = b.t AND a.lot_id <> b.lot_id
       WHERE 2 * 6371.0 * asin(least(1.0, sqrt(pow(sin((b.la - a.la) / 2), 2)
             + cos(a.la) * cos(b.la) * pow(sin((b.lo - a.lo) / 2), 2)))) <= 0.5)
SELECT q.lot_id, q.t, q.own_price, count(pr.other) AS neighbours, avg(pr.other) AS neighbour_price
FROM q LEFT JOIN pr ON q.lot_id = pr.lot_id AND q.t = pr.t
GROUP BY q.lot_id, q.t, q.own_price""")

# Half-hour grid with the last reading carried forward.
HALF_HOUR_GRID_SQL = READINGS_CTE + r"""
, o AS (SELECT reading_id, lot_id, ts, Occupancy FROM p
        WHERE lot_id IS NOT NULL AND ts IS NOT NULL AND Occupancy IS NOT NULL),
g AS (SELECT DISTINCT lot_id, CAST(ts AS DATE) AS day FROM o),
s AS (SELECT lot_id, day, CAST(day AS TIMESTAMP) + INTERVAL 8 HOUR + j * INTERVAL 30 MINUTE AS slot
      FROM g, range(0, 28) t(j)),
c AS (SELECT s.lot_id, s.slot, o.Occupancy, o.ts, o.reading_id FROM s LEFT JOIN o
        ON o.lot_id = s.lot_id AND CAST(o.ts AS DATE) = s.day AND o.ts <= s.slot),
b AS (SELECT lot_id, slot, arg_max(Occupancy, (ts, reading_id)) AS occupancy, max(ts) AS ts
      FROM c GROUP BY 1, 2)
SELECT lot_id, slot, occupancy, CAST(epoch(slot) - epoch(ts) AS BIGINT) AS age_seconds FROM b
"""

# Exponentially smoothed per-lot daily price.
SMOOTHED_LOT_PRICE_SQL = LOT_DAILY_PRICE_SQL.replace("WITH r AS", "WITH RECURSIVE r AS", 1).replace(
    "SELECT lot_id, t, readings, demand, least(greatest(10e0 + 1e-1 * demand, 5e0), 20e0) AS price\nFROM d",
    """, e AS (SELECT lot_id, t, least(greatest(10e0 + 1e-1 * demand, 5e0), 20e0) AS price,
                  row_number() OVER (PARTITION BY lot_id ORDER BY t) AS k FROM d),
s AS (SELECT lot_id, k, t, price, price AS smoothed FROM e WHERE k = 1
      UNION ALL
      SELECT e.lot_id, e.k, e.t, e.price, 0.3e0 * e.price + 0.7e0 * s.smoothed
      FROM s JOIN e ON e.lot_id = s.lot_id AND e.k = s.k + 1)
SELECT lot_id, t, price, smoothed FROM s""")

# Lots holding at least 1.75% of all queued vehicles.
QUEUE_HEAVY_HITTERS_SQL = READINGS_CTE + r"""
, q AS (SELECT lot_id, sum(QueueLength) AS s FROM p
        WHERE lot_id IS NOT NULL AND QueueLength > 0 GROUP BY 1)
SELECT lot_id, s / (SELECT sum(s) FROM q) AS share FROM q
WHERE s / (SELECT sum(s) FROM q) >= 0.0175
"""

# The feature hand-off rows.
FEATURE_EXPORT_SQL = READINGS_CTE + r"""
SELECT strftime(ts, '%Y-%m-%d %H:%M:%S') AS Timestamp, Occupancy, Capacity, QueueLength,
       traffic AS Traffic, IsSpecialDay, vehicle_weight AS VehicleWeight, lot_id, reading_id
FROM p WHERE ts IS NOT NULL
"""

# A lot's price relative to the mean price of the lots around it.
ZONE_COMPETITOR_INDEX_SQL = f"""
SELECT l.Zone AS zone, t, lot_id, own_price, neighbour_price, own_price / neighbour_price AS price_index,
       coalesce(abs(own_price - neighbour_price) > 0.5, false) AS far
FROM ({COMPETITOR_PRICE_SQL}) c JOIN lots l ON c.lot_id = l.SystemCodeNumber
"""

# The nearest lot with free bays for every reading of a full lot.
FULL_LOT_REDIRECTS_SQL = READINGS_CTE + r"""
, l AS (SELECT SystemCodeNumber AS lot_id, radians(Latitude) AS la, radians(Longitude) AS lo FROM lots
        WHERE Latitude IS NOT NULL AND Longitude IS NOT NULL),
near AS (SELECT a.lot_id, b.lot_id AS other,
                2 * 6371.0 * asin(least(1.0, sqrt(pow(sin((b.la - a.la) / 2), 2)
                    + cos(a.la) * cos(b.la) * pow(sin((b.lo - a.lo) / 2), 2)))) AS km
         FROM l a JOIN l b ON a.lot_id <> b.lot_id),
m AS (SELECT reading_id, lot_id, ts, Occupancy, Capacity FROM p SEMI JOIN l USING (lot_id)
      WHERE ts IS NOT NULL AND Occupancy IS NOT NULL AND Capacity IS NOT NULL),
f AS (SELECT * FROM m WHERE Capacity > 0 AND Occupancy >= Capacity),
c AS (SELECT f.reading_id, near.other, near.km,
             arg_max(o.Capacity - o.Occupancy, (o.ts, o.reading_id)) AS free
      FROM f JOIN near ON near.lot_id = f.lot_id AND near.km <= 0.5
      JOIN m o ON o.lot_id = near.other AND o.ts <= f.ts AND CAST(o.ts AS DATE) = CAST(f.ts AS DATE)
      GROUP BY ALL),
b AS (SELECT DISTINCT ON (reading_id) * FROM c WHERE free > 0 ORDER BY reading_id, km, other)
SELECT f.reading_id, f.lot_id, f.ts, b.other AS target_lot, b.km AS distance_km, b.free AS free_bays
FROM f LEFT JOIN b USING (reading_id)
"""

# Vehicle-hours per lot and day, charged at three prices.
PRICE_REVENUE_BACKTEST_SQL = f"""
WITH walked AS ({RUNNING_PRICE_SQL}),
daily AS ({LOT_DAILY_PRICE_SQL}),
o AS (SELECT DISTINCT ON (reading_id) reading_id, Occupancy FROM lot_readings WHERE Occupancy IS NOT NULL),
h AS (SELECT lot_id, CAST(ts AS DATE) AS day, price,
             greatest(Occupancy, 0) * epoch(lead(ts) OVER (PARTITION BY lot_id, CAST(ts AS DATE)
                                                           ORDER BY ts, reading_id) - ts) / 3600 AS hours
      FROM walked JOIN o USING (reading_id)),
s AS (SELECT lot_id, day, coalesce(sum(hours), 0) AS vehicle_hours,
             coalesce(sum(hours * price), 0) AS running_revenue FROM h GROUP BY ALL),
known AS (SELECT s.lot_id, s.day, arg_max(daily.price, t) AS price
          FROM s JOIN daily ON daily.lot_id = s.lot_id AND t <= s.day GROUP BY ALL),
posted AS (SELECT SystemCodeNumber AS lot_id, price_date AS day,
                  arg_max(coalesce(price, -1), (posted_at, posting_id)) AS price
           FROM price_postings GROUP BY ALL)
SELECT s.lot_id, s.day, vehicle_hours, running_revenue, vehicle_hours * known.price AS daily_revenue,
       CASE WHEN posted.price BETWEEN 5 AND 20 THEN vehicle_hours * posted.price END AS posted_revenue
FROM s LEFT JOIN known USING (lot_id, day) LEFT JOIN posted USING (lot_id, day)
"""
