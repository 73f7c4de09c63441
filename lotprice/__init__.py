"""Demand-driven pricing for capacity-limited sites (car parks) on Apache Spark.

The package turns occupancy readings into prices with two models:

* Model 1, a bounded running price per lot, carried forward reading by reading;
* Model 2, a daily demand price computed from the day's occupancy, queues,
  traffic, special-day flag and vehicle mix, pooled or per lot.

Sub-packages:

``functions``
    Column expressions (parsing, label encoding, ratios, clamps, pricing rules).
``sources``
    Readers and writers: project tables, the feature hand-off CSV, raw feed lines.
``operators``
    DataFrame -> DataFrame building blocks (deduplication, chunked ordered scans,
    daily aggregates, runs, top-k, clustering, regression, spatial joins).
``plans``
    End-to-end jobs: each takes ``(spark, data_dir)`` and returns a DataFrame.
``streaming``
    Structured Streaming jobs over the live feature feed.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
