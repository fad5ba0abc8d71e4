"""Jobs that must fail whole, keep old tables, or set rows aside."""

import datetime as dt
import os
import shutil

import pytest

from pantry.operators import catalog, cleaning, ratings
from pantry.plans import common, maintenance
from pantry.sources.feeds import FEED_SCHEMAS
from pantry.sources.store import read_table, replace_table, table_exists
from tests.conftest import data_dir


def _copy_feeds(dst):
    src = os.path.join(data_dir(), "sf0.001")
    for name in FEED_SCHEMAS:
        shutil.copy(os.path.join(src, f"{name}.parquet"), os.path.join(dst, f"{name}.parquet"))


def test_load_fails_whole_on_a_mistyped_feed(spark, tmp_dir):
    feeds = os.path.join(tmp_dir, "feeds")
    os.makedirs(feeds)
    _copy_feeds(feeds)
    os.remove(os.path.join(feeds, "pizza_names.parquet"))
    spark.createDataFrame([("one", "Plain")], "pizza_id string, pizza_name string") \
        .coalesce(1).write.parquet(os.path.join(feeds, "pizza_names.parquet"))
    with pytest.raises(ValueError, match="pizza_names"):
        maintenance.load_raw_tables(spark, feeds)
    assert not table_exists(spark, common.table_path(spark, feeds, "raw", "purchases"))


def test_retype_fails_and_keeps_the_old_table(spark, tmp_dir):
    path = os.path.join(tmp_dir, "names")
    good = spark.createDataFrame([(1, "Plain")], "pizza_id bigint, pizza_name string")
    replace_table(catalog.retype_varchar(good, "pizza_name"), path)
    too_long = spark.createDataFrame([(2, "x" * 256)], "pizza_id bigint, pizza_name string")
    with pytest.raises(Exception):
        replace_table(catalog.retype_varchar(too_long, "pizza_name"), path)
    assert [tuple(r) for r in read_table(spark, path).collect()] == [(1, "Plain")]
    field = read_table(spark, path).schema["pizza_name"]
    assert field.metadata.get(catalog.VARCHAR_KEY) == "varchar(255)"


def test_invalid_ratings_are_quarantined_with_reasons(spark):
    runs = cleaning.clean_deliveries(spark.createDataFrame(
        [(1, 7, "2020-01-01 10:00:00", "5", "10", None), (2, 7, None, None, None, "Customer Cancellation")],
        "order_id bigint, runner_id bigint, pickup_time string, distance string, duration string, "
        "cancellation string"))
    t = dt.datetime(2020, 1, 2)
    # made-up ratings: one kept, a later equal-time pair, and one row for each kind of invalid input
    rows = [(1, 3, t, "ok"), (1, 4, t + dt.timedelta(hours=1), None), (1, 2, t + dt.timedelta(hours=1), None),
            (1, 4, t + dt.timedelta(hours=1), None), (1, 6, t, None), (1, None, t, None),
            (2, 5, t, None), (3, 5, t, None)]
    df = spark.createDataFrame(rows, "order_id bigint, rating int, rated_at timestamp_ntz, comment string")
    kept, quarantined = ratings.validate_ratings(df, runs)
    assert [tuple(r) for r in kept.collect()] == [(1, 7, 4, t + dt.timedelta(hours=1))]
    reasons = sorted(r.reason for r in quarantined.collect())
    assert reasons == ["missing rating", "order cancelled", "order not dispatched", "rating out of range"]
