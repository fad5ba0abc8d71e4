"""Stream jobs over a feed folder: run until the files present are processed, return the table.

Each job keeps its checkpoint and sink side by side under the workspace, named
for the feed folder, so running it again resumes from where it stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pantry.plans.common import feed, publish, table_path
from pantry.streaming import live


def _paths(spark: SparkSession, root: str, name: str) -> tuple[str, str]:
    """Sink table and query checkpoint of one stream, kept side by side in one folder.

    The two only make sense together: the checkpoint records which files and
    micro-batches the sink already holds.
    """
    return (table_path(spark, root, "streams_by_batch", name, "sink"),
            table_path(spark, root, "streams_by_batch", name, "checkpoint"))


def feed_files(root: str, name: str) -> str:
    """A pattern for the feed's own path, which a stream can read whether it is one file or a folder of files."""
    return f"{root.rstrip('/')}/{name}.parque[t]"


def stream_clean_deliveries(spark: SparkSession, root: str) -> DataFrame:
    """Stream runner_orders into the cleaned deliveries, one row per order_id; returns them."""
    target, ck = _paths(spark, root, "deliveries_cleaned")
    live.stream_clean_deliveries(spark, feed_files(root, "runner_orders"), target, ck).awaitTermination()
    return live.cleaned_deliveries(spark, target)


def stream_courier_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """Stream runner_orders into one row per order, and count dispatched and cancelled orders per courier.

    A resent order replaces its row, so nothing about orders is kept in stream state.
    """
    target, ck = _paths(spark, root, "courier_outcomes")
    live.stream_clean_deliveries(spark, feed_files(root, "runner_orders"), target, ck).awaitTermination()
    return live.courier_outcomes(live.cleaned_deliveries(spark, target))


def stream_member_points(spark: SparkSession, root: str) -> DataFrame:
    """Stream purchases into loyalty points per customer, late rows included; returns them."""
    target, ck = _paths(spark, root, "member_points")
    live.stream_member_points(spark, feed_files(root, "purchases"), feed(spark, root, "menu"), target, ck).awaitTermination()
    return live.member_points(spark, target)


def stream_order_volume(spark: SparkSession, root: str) -> DataFrame:
    """Stream order lines into pizzas and distinct orders per hour of order time; returns them."""
    target, ck = _paths(spark, root, "order_volume")
    live.stream_order_volume(spark, feed_files(root, "customer_orders"), target, ck).awaitTermination()
    return live.order_volume(spark, target)


def stream_order_status(spark: SparkSession, root: str) -> DataFrame:
    """Stream order lines and deliveries, and write the current state of every order to a table; returns it."""
    target, ck = _paths(spark, root, "order_news")
    live.stream_order_news(spark, feed_files(root, "customer_orders"), feed_files(root, "runner_orders"), target, ck).awaitTermination()
    return publish(live.order_status(spark, target), spark, root, "order_status")
