"""Live versions of the cleaning and counting jobs.

Every stream reads its feed folder with the declared schema, so new files are picked
up as they land, and ``foreachBatch`` stores each micro-batch under its number
(``pantry.sources.batches``). A restarted query repeats at most its last micro-batch,
which then replaces itself, so nothing is lost or counted twice. Aggregating streams
keep their running state in Spark's state store (RocksDB when the session is built by
``pantry.session.build_session``).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pantry.operators.cleaning import DELIVERIES, DELIVERIES_SQL, clean_delivery_rows
from pantry.operators.loyalty import points_for
from pantry.sources.batches import latest_rows, read_batches, write_batch
from pantry.sources.feeds import FEED_SCHEMAS

POINTS = "customer_id string, points bigint"
WINDOWS = "window_start timestamp_ntz, order_id bigint, n_items bigint"
ORDER_NEWS = "order_id bigint, order_time timestamp_ntz, n_items bigint, runner_id bigint, status string"


def _source(spark: SparkSession, feed: str, folder: str, max_files_per_trigger: int | None) -> DataFrame:
    """Stream the Parquet files of one feed landing in `folder`, a path or pattern."""
    reader = spark.readStream.schema(FEED_SCHEMAS[feed])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def _start(df: DataFrame, target: str, checkpoint: str, mode: str, available_now: bool,
           prepare: Callable[[DataFrame], DataFrame] = lambda batch: batch) -> StreamingQuery:
    """Store every micro-batch of df, after `prepare`, under its number in `target`."""
    writer = (df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
              .foreachBatch(lambda batch, number: write_batch(prepare(batch), target, number)))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def stream_clean_deliveries(spark: SparkSession, source: str, target: str, checkpoint: str,
                            available_now: bool = True,
                            max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Clean runner_orders rows as they arrive and upsert them by order_id into `target`."""
    rows = clean_delivery_rows(_source(spark, "runner_orders", source, max_files_per_trigger))
    return _start(rows, target, checkpoint, "append", available_now, lambda batch: batch.dropDuplicates(["order_id"]))


def cleaned_deliveries(spark: SparkSession, target: str) -> DataFrame:
    """The table that ``stream_clean_deliveries`` keeps: one row per order_id."""
    return latest_rows(spark, target, DELIVERIES, ["order_id"])


def courier_outcomes(deliveries: DataFrame) -> DataFrame:
    """Dispatched and cancelled orders per courier, from ``cleaned_deliveries``."""
    return deliveries.groupBy("runner_id").agg(
        F.count(F.lit(1)).alias("n_orders"), F.count_if(F.col("cancellation").isNotNull()).alias("n_cancelled"))


def stream_member_points(spark: SparkSession, source: str, menu: DataFrame, target: str,
                         checkpoint: str, bonus_item: str = "sushi", rate: int = 10,
                         multiplier: int = 2, available_now: bool = True,
                         max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Loyalty points per customer, updated as purchases arrive in any order.

    There is no watermark: a purchase counts however late it arrives, so the
    state holds one running sum per customer.
    """
    purchases = _source(spark, "purchases", source, max_files_per_trigger)
    s = purchases.join(menu.select("product_id", "product_name", "price"), "product_id")
    pts = points_for(F.col("price"), F.col("product_name") == F.lit(bonus_item), rate, multiplier)
    points = s.groupBy("customer_id").agg(F.sum(pts).alias("points"))
    return _start(points, target, checkpoint, "update", available_now)


def member_points(spark: SparkSession, target: str) -> DataFrame:
    """The points that ``stream_member_points`` keeps: one row per customer."""
    return latest_rows(spark, target, POINTS, ["customer_id"])


def stream_order_volume(spark: SparkSession, source: str, target: str, checkpoint: str,
                        lateness: str = "72 hours", available_now: bool = True,
                        max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Pizzas per order and hour window of order_time, kept until `lateness` has passed.

    ``order_volume`` sums them up into pizzas and distinct orders per hour.
    """
    lines = _source(spark, "customer_orders", source, max_files_per_trigger)
    # Watermarks need instants: read the wall-clock order_time as a UTC instant and back.
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    event = F.timestamp_seconds(F.timestamp_diff("SECOND", epoch, F.col("order_time")))
    per_order = (lines.where(F.col("order_time").isNotNull())
                 .withColumn("_event", event)
                 .withWatermark("_event", lateness)
                 .groupBy(F.window("_event", "1 hour"), "order_id")
                 .agg(F.count(F.lit(1)).alias("n_items"))
                 .select(F.timestamp_add("SECOND", F.unix_seconds(F.col("window.start")), epoch)
                         .alias("window_start"), "order_id", "n_items"))
    return _start(per_order, target, checkpoint, "update", available_now)


def order_volume(spark: SparkSession, target: str) -> DataFrame:
    """Pizzas and distinct orders per hour, from what ``stream_order_volume`` keeps."""
    return latest_rows(spark, target, WINDOWS, ["window_start", "order_id"]).groupBy("window_start").agg(
        F.sum("n_items").cast("long").alias("n_items"), F.count(F.lit(1)).alias("n_orders"))


def stream_order_news(spark: SparkSession, lines: str, deliveries: str, target: str, checkpoint: str,
                      available_now: bool = True, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """What each micro-batch says about orders, from order lines and deliveries arriving as two streams.

    Either stream may run ahead of the other by any time, and nothing waits for its
    counterpart: a micro-batch only adds up its own lines and notes its deliveries, so
    the query keeps no state and no watermark drops late rows. ``order_status`` puts
    the news of an order together.
    """
    ordered = _source(spark, "customer_orders", lines, max_files_per_trigger).select(
        "order_id", "order_time", F.lit(1).cast("bigint").alias("n_items"),
        F.lit(None).cast("bigint").alias("runner_id"), F.lit(None).cast("string").alias("status"))
    status = F.when(F.col("cancellation").isNull(), "delivered").otherwise("cancelled")
    sent = clean_delivery_rows(_source(spark, "runner_orders", deliveries, max_files_per_trigger)).select(
        "order_id", F.lit(None).cast("timestamp_ntz").alias("order_time"), F.lit(0).cast("bigint").alias("n_items"),
        "runner_id", status.alias("status"))
    return _start(ordered.unionByName(sent), target, checkpoint, "append", available_now, _news_by_order)


def _news_by_order(news: DataFrame) -> DataFrame:
    """One row per order. Delivery rows of one order are copies, so any of them tells its courier and status."""
    return news.groupBy("order_id").agg(
        F.min("order_time").alias("order_time"), F.sum("n_items").alias("n_items"),
        F.max("runner_id").alias("runner_id"), F.max("status").alias("status"))


def order_status(spark: SparkSession, target: str) -> DataFrame:
    """The current state of every order with lines: waiting, cancelled or delivered, and its courier."""
    orders = _news_by_order(read_batches(spark, target, ORDER_NEWS)).where(F.col("n_items") > 0)
    return orders.withColumn("status", F.coalesce("status", F.lit("waiting")))


# ---------------------------------------------------------------------------
# DuckDB statements stating the final tables, used by the tests as an oracle.

STREAM_COURIER_OUTCOMES_SQL = f"""
SELECT runner_id, count(*) AS n_orders, count(cancellation) AS n_cancelled FROM ({DELIVERIES_SQL})
GROUP BY runner_id"""

STREAM_ORDER_VOLUME_SQL = """
SELECT date_trunc('hour', order_time) AS window_start, count(*) AS n_items, count(DISTINCT order_id) AS n_orders
FROM customer_orders WHERE order_time IS NOT NULL GROUP BY 1"""

STREAM_ORDER_STATUS_SQL = f"""
SELECT o.order_id, o.order_time, o.n_items, r.runner_id, CASE WHEN r.order_id IS NULL THEN 'waiting'
  WHEN r.cancellation IS NOT NULL THEN 'cancelled' ELSE 'delivered' END AS status
FROM (SELECT order_id, min(order_time) AS order_time, count(*) AS n_items FROM customer_orders GROUP BY order_id) o
LEFT JOIN ({DELIVERIES_SQL}) r ON o.order_id = r.order_id"""
