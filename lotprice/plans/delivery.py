"""From delivered raw CSV files to live daily prices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotprice.operators.demand import PriceRule
from lotprice.operators.ordering import reliable_checkpoint
from lotprice.operators.readings import encoded, unpriceable_reason
from lotprice.plans.common import run_name
from lotprice.plans.export import as_features
from lotprice.plans.live import DAILY_SCHEMA, sink_rows
from lotprice.sources.feed_files import accepted_readings, parsed_lines, read_feed_files
from lotprice.sources.handoff import read_features_stream, write_features
from lotprice.streaming.jobs import start_daily_price


def price_delivered_files(spark: SparkSession, files: str, root: str,
                          rule: PriceRule | None = None) -> DataFrame:
    """One demand price per closed day of the CSV files under ``files``.

    Readings that can be priced go into a hand-off CSV under ``root/features``,
    which the live pricer streams. A day is priced once, when a later day has
    begun. Rejected lines and readings are kept with their reason under
    ``root/rejected_lines`` and ``root/rejected_readings``.

    Called again with the same ``root``, the live pricer resumes where it
    stopped: readings it has seen are passed over and new ones count. Returns all
    days priced so far.
    """
    run = run_name()
    parsed = parsed_lines(read_feed_files(spark, files))
    (parsed.where(F.col("reason").isNotNull()).select("file_name", "line_no", "reason", "line")
     .write.parquet(f"{root}/rejected_lines/{run}"))
    readings = reliable_checkpoint(
        encoded(accepted_readings(parsed).withColumnRenamed("ID", "reading_id"))
        .withColumn("reason", unpriceable_reason()))
    readings.where(F.col("reason").isNotNull()).write.parquet(f"{root}/rejected_readings/{run}")
    write_features(as_features(readings.where(F.col("reason").isNull())), f"{root}/features/{run}")

    query = start_daily_price(spark, read_features_stream(spark, f"{root}/features/*"), root, rule=rule,
                              in_time_order=True)
    query.awaitTermination()
    return sink_rows(spark, root, "daily_price", DAILY_SCHEMA)
