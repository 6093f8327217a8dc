"""Run the streaming jobs until they have processed all feed data available in a folder.

Each job writes to the ``target`` warehouse, which defaults to a new one under the session's shared
folder. Rerunning a job with the same target resumes from where it stopped.
"""

from pyspark.sql import DataFrame, SparkSession

from lendkit.schema import FEED
from lendkit.sources.warehouse import open_target, read_star
from lendkit.streaming import ingest, monitors
from lendkit.streaming.batches import read_feed_stream


def stream_feed_upsert(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Upsert the feed and return the latest valid record for each loan in it."""
    feed = _read_warehouse_feed_stream(spark, folder)
    warehouse = open_target(spark, target)
    ingest.start_feed_upsert(feed, warehouse).awaitTermination()
    return ingest.latest_loans(warehouse).select(
        "loan_id",
        "feed_id",
        "extracted_at",
        "status_key",
        "total_pymnt",
        "out_prncp",
        "recoveries",
    )


def stream_risk_by_grade(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Return risk metrics per grade after applying the feed's updates and inserts."""
    feed = _read_warehouse_feed_stream(spark, folder)
    warehouse = open_target(spark, target)
    monitors.start_risk_by_grade(
        feed, read_star(spark, folder), warehouse
    ).awaitTermination()
    return warehouse.read(monitors.RISK_BY_GRADE)


def stream_quarterly_drop_alert(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Return payments per issue quarter after applying the feed, flagging sharp drops."""
    feed = _read_warehouse_feed_stream(spark, folder)
    warehouse = open_target(spark, target)
    monitors.start_payment_alerts(
        feed, read_star(spark, folder), warehouse
    ).awaitTermination()
    return warehouse.read(monitors.PAYMENT_ALERTS)


def stream_daily_feed_quality(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Return daily counts of deliveries that were late, invalid or had an unknown dimension key."""
    feed = _read_warehouse_feed_stream(spark, folder)
    warehouse = open_target(spark, target)
    monitors.start_daily_quality(
        feed, read_star(spark, folder), warehouse
    ).awaitTermination()
    return warehouse.read(monitors.DAILY_QUALITY)


def stream_newly_at_risk_loans(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Return loans that were in good standing at the last load but are at risk in the feed."""
    feed = _read_warehouse_feed_stream(spark, folder)
    warehouse = open_target(spark, target)
    monitors.start_watch_list(
        feed, read_star(spark, folder), warehouse
    ).awaitTermination()
    return monitors.watch_list(warehouse)


def _read_warehouse_feed_stream(spark: SparkSession, folder: str) -> DataFrame:
    return read_feed_stream(spark, f"{folder}/{FEED.name}.parquet")
