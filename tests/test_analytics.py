"""Approximate and fitted jobs checked against brute force on sf0.01."""

import duckdb
import numpy as np
import pandas as pd
import pytest

from lotprice.plans import analytics, sql_statements

READINGS = """
WITH r AS (SELECT DISTINCT ON (reading_id) * FROM '{d}/lot_readings.parquet'),
p AS (SELECT SystemCodeNumber AS lot_id, Occupancy, Capacity,
             Occupancy / CASE WHEN Capacity = 0 THEN 1 ELSE Capacity END AS ratio,
             CASE WHEN regexp_matches(LastUpdatedDate || ' ' || LastUpdatedTime,
                       '^\\d{{1,2}}-\\d{{1,2}}-\\d{{4}} \\d{{1,2}}:\\d{{1,2}}:\\d{{1,2}}$')
                  THEN try_strptime(LastUpdatedDate || ' ' || LastUpdatedTime, '%d-%m-%Y %H:%M:%S')
             END AS ts
      FROM r)
SELECT * FROM p WHERE lot_id IS NOT NULL AND Occupancy IS NOT NULL AND Capacity IS NOT NULL
"""


@pytest.fixture(scope="module")
def readings(sf_dir):
    return duckdb.sql(READINGS.format(d=sf_dir)).df()


def test_quantiles_are_values_within_rank_error(spark, sf_dir, readings):
    got = {r.lot_id: r for r in analytics.occupancy_quantiles(spark, sf_dir).collect()}
    for lot, g in readings.groupby("lot_id"):
        values = np.sort(g["ratio"].to_numpy())
        n = len(values)
        assert got[lot].readings == n
        for q, field in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = getattr(got[lot], field)
            assert v in set(values)
            lo, hi = np.searchsorted(values, v, "left"), np.searchsorted(values, v, "right")
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


def test_kmeans_matches_numpy_lloyd(spark, sf_dir, readings):
    r = readings.dropna(subset=["ts"]).copy()
    r["h"] = r["ts"].dt.hour
    lots = sorted(r["lot_id"].unique())
    prof = np.array([[r[(r.lot_id == lot) & (r.h == h)]["ratio"].mean()
                      if ((r.lot_id == lot) & (r.h == h)).any()
                      else r[r.lot_id == lot]["ratio"].mean() for h in range(24)] for lot in lots])
    c = prof[:5].copy()
    while True:
        lab = np.array([int(np.argmin(((c - p) ** 2).sum(axis=1))) for p in prof])
        new = np.array([prof[lab == k].mean(axis=0) if (lab == k).any() else c[k]
                        for k in range(5)])
        if np.allclose(new, c, rtol=0, atol=1e-12):
            break
        c = new
    got = {x.lot_id: (x.cluster, x.distance) for x in
           analytics.lot_profile_clusters(spark, sf_dir).collect()}
    assert [got[lot][0] for lot in lots] == lab.tolist()
    dist = np.sqrt(((prof - c[lab]) ** 2).sum(axis=1))
    assert [got[lot][1] for lot in lots] == pytest.approx(dist.tolist(), abs=1e-9)


def test_forecast_beats_seasonal_baseline(spark, sf_dir, readings):
    out = analytics.occupancy_forecast(spark, sf_dir).toPandas()
    assert out["predicted"].notna().all() and len(out) > 0
    r = readings.dropna(subset=["ts"]).copy()
    cutoff = pd.Timestamp(r["ts"].max().date()) + pd.Timedelta(days=1 - 14)
    hist = r[(r.ts < cutoff) & (r.ts >= cutoff - pd.Timedelta(days=28))].copy()
    hist["wd"], hist["h"] = hist.ts.dt.weekday, hist.ts.dt.hour
    base = hist.groupby(["lot_id", "wd", "h"])["ratio"].mean()
    lot_mean = r[r.ts < cutoff].groupby("lot_id")["ratio"].mean()
    overall = r[r.ts < cutoff]["ratio"].mean()
    hs = pd.to_datetime(out["hour_start"])

    def baseline(lot, t):
        key = (lot, t.weekday(), t.hour)
        return base[key] if key in base.index else lot_mean.get(lot, overall)
    b = np.array([baseline(lot, t) for lot, t in zip(out.lot_id, hs)])
    mae = np.abs(out["predicted"] - out["actual"]).mean()
    assert mae <= np.abs(b - out["actual"]).mean() + 1e-12


FEATURES = sql_statements.READINGS_CTE + """
, d AS (
  SELECT lot_id, CAST(ts AS DATE) AS day,
         CASE WHEN max(Capacity) = 0 THEN 1 ELSE max(Capacity) END AS c,
         (max(Occupancy) + min(Occupancy)) / 2 AS mid, avg(QueueLength) AS queue,
         avg(traffic) AS traffic, max(IsSpecialDay) AS special,
         CAST(sum(wdec) AS DOUBLE) / count(*) AS vehicle, avg(Occupancy) AS mocc
  FROM v WHERE lot_id IS NOT NULL GROUP BY 1, 2)
SELECT a.mid / a.c AS occupancy, a.queue, a.traffic, a.special, a.vehicle, b.mocc / b.c AS target
FROM d a JOIN d b ON a.lot_id = b.lot_id AND b.day = a.day + 1
"""


def test_demand_fit_matches_numpy(spark, sf_dir):
    rows = {r.term: r.value for r in analytics.demand_coefficient_fit(spark, sf_dir).collect()}
    con = duckdb.connect()
    con.sql(f"CREATE VIEW lot_readings AS SELECT * FROM '{sf_dir}/lot_readings.parquet'")
    data = con.sql(FEATURES).df()
    x = np.column_stack([np.ones(len(data)), data[["occupancy", "queue", "traffic", "special",
                                                    "vehicle"]].to_numpy(dtype=float)])
    y = data["target"].to_numpy(dtype=float)
    beta = np.linalg.lstsq(x, y, rcond=None)[0]
    names = ["intercept", "occupancy", "queue", "traffic", "special", "vehicle"]
    assert [rows[n] for n in names] == pytest.approx(beta.tolist(), rel=1e-6, abs=1e-8)
    resid = y - x @ beta
    assert rows["r2"] == pytest.approx(1 - resid @ resid / ((y - y.mean()) @ (y - y.mean())))
    assert rows["rows"] == len(data)


def test_forecast_reads_the_readings_once(spark, sf_dir, capsys):
    analytics.occupancy_forecast(spark, sf_dir).explain()
    assert "FileScan" not in capsys.readouterr().out
