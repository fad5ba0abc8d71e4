"""Shared inputs and output locations of the jobs."""

from __future__ import annotations

import hashlib
import uuid
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from pantry.operators.cleaning import clean_deliveries, clean_order_lines, normalize_recipes
from pantry.session import workspace
from pantry.sources.feeds import feed_path, read_feed
from pantry.sources.store import _fs, read_table, replace_table


def source_key(root: str) -> str:
    """Short stable name for a feed folder, so outputs of different folders never mix."""
    return hashlib.sha1(root.rstrip("/").encode()).hexdigest()[:12]


def table_path(spark: SparkSession, root: str, *name: str) -> str:
    return "/".join([workspace(spark), "tables", source_key(root), *name])


def publish(df: DataFrame, spark: SparkSession, root: str, *name: str) -> DataFrame:
    """Write df as the new version of a workspace table and return the written rows."""
    path = table_path(spark, root, *name)
    replace_table(df, path)
    return read_table(spark, path)


@contextmanager
def staged(df: DataFrame, spark: SparkSession, root: str, name: str):
    """Write an intermediate used several times by one job as Parquet and yield it read back.

    Later uses then scan a columnar table (with pruning) instead of recomputing
    it; the copy lives in the shared workspace, so it survives lost executors.
    The folder is made fresh for this run and removed when the block ends, so
    everything that reads it must have run by then (for example by publishing).
    """
    path = table_path(spark, root, "stage", name, uuid.uuid4().hex[:12])
    df.write.parquet(path)
    try:
        yield spark.read.parquet(path)
    finally:
        fs, hpath = _fs(spark, path)
        fs.delete(hpath, True)


def feed(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_feed(spark, root, name)


def lines(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned order lines of the present feed."""
    return clean_order_lines(feed(spark, root, "customer_orders"))


def runs(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned deliveries of the present feed, one per order_id."""
    return clean_deliveries(feed(spark, root, "runner_orders"))


def bridge(spark: SparkSession, root: str) -> DataFrame:
    """Recipe bridge rows (pizza_id, topping_id) of the present feed."""
    return normalize_recipes(feed(spark, root, "pizza_recipes"))


def _feed_files(spark: SparkSession, root: str, name: str) -> list[tuple[str, int, int]]:
    """Name, length and modification time of the present files of a feed."""
    fs, path = _fs(spark, feed_path(root, name))
    files, found = fs.listFiles(path, True), []
    while files.hasNext():
        f = files.next()
        found.append((f.getPath().getName(), f.getLen(), f.getModificationTime()))
    return sorted(found)


def feed_state(spark: SparkSession, root: str, *names: str) -> str:
    """A short name for the present files of the feeds; it changes when a file is added, removed or rewritten."""
    return hashlib.sha1(repr([_feed_files(spark, root, name) for name in names]).encode()).hexdigest()[:12]


def feed_time(spark: SparkSession, root: str, name: str) -> int:
    """When the newest file of a feed was written, in milliseconds."""
    return max((changed for _, _, changed in _feed_files(spark, root, name)), default=0)
