"""Snapshot tables, keyed merges and streams that stop, restart and see repeats and late rows."""

import datetime as dt
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from pantry.operators import cleaning, loyalty
from pantry.plans.maintenance import merge_delivery_batch, merged_deliveries
from pantry.sources.batches import latest_rows, write_batch
from pantry.sources.feeds import read_feed
from pantry.sources.store import read_table, replace_table, table_exists
from pantry.streaming import live
from tests.conftest import data_dir


def bag(df):
    return Counter(tuple(r) for r in df.collect())


def test_replace_keeps_readers_on_committed_snapshots(spark, tmp_dir):
    path = os.path.join(tmp_dir, "t")
    assert not table_exists(spark, path)
    replace_table(spark.range(3).toDF("k"), path)
    # A folder without a commit marker (a writer that stopped midway) is never read.
    os.makedirs(os.path.join(path, "snap-000000009-deadbeef"))
    assert sorted(r.k for r in read_table(spark, path).collect()) == [0, 1, 2]
    replace_table(spark.range(5).toDF("k"), path)
    assert read_table(spark, path).count() == 5


def test_latest_batch_wins_by_key_and_a_repeated_batch_replaces_itself(spark, tmp_dir):
    path, schema = os.path.join(tmp_dir, "u"), "k bigint, v string"
    write_batch(spark.createDataFrame([(1, "a"), (2, "b"), (None, "n")], schema), path, 0)
    second = spark.createDataFrame([(2, "B"), (3, "c"), (None, "N")], schema)
    expected = Counter([(1, "a"), (2, "B"), (3, "c"), (None, "N")])
    for _ in range(2):
        write_batch(second, path, 1)
        assert bag(latest_rows(spark, path, schema, ["k"])) == expected
    assert spark.read.parquet(path).count() == 6


def test_a_table_of_empty_batches_is_empty(spark, tmp_dir):
    path = os.path.join(tmp_dir, "e")
    write_batch(spark.createDataFrame([], "k bigint, v string"), path, 0)
    assert latest_rows(spark, path, "k bigint, v string", ["k"]).count() == 0


def test_batches_merge_in_any_order_and_on_replay(spark, tmp_dir):
    raw = read_feed(spark, os.path.join(data_dir(), "sf0.001"), "runner_orders")
    parts = [raw.where(F.col("order_id") % 3 == i) for i in range(3)]
    expected = bag(cleaning.clean_deliveries(raw))
    for name, order in (("a", [0, 1, 2, 1]), ("b", [2, 0, 2, 1])):
        target = os.path.join(tmp_dir, name)
        for number in order:
            merge_delivery_batch(parts[number], target, number)
        assert bag(merged_deliveries(spark, target)) == expected


def _write_parts(spark, df, folder, n):
    """Split a feed into n files written in order, as if they arrived one after another."""
    rows = df.withColumn("_part", F.floor(F.rand(7) * n))
    for i in range(n):
        rows.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(os.path.join(folder, f"part{i}"))


def _land(src_folder, dst_folder, i):
    os.makedirs(dst_folder, exist_ok=True)
    part = os.path.join(src_folder, f"part{i}")
    for name in os.listdir(part):
        if name.endswith(".parquet"):
            os.link(os.path.join(part, name), os.path.join(dst_folder, f"{i:03d}-{name}"))


def test_clean_deliveries_stream_resumes_without_loss_or_duplicates(spark, tmp_dir):
    raw = read_feed(spark, os.path.join(data_dir(), "sf0.001"), "runner_orders")
    resent = raw.limit(50)
    staged, landing = os.path.join(tmp_dir, "staged"), os.path.join(tmp_dir, "landing")
    _write_parts(spark, raw.unionByName(resent), staged, 4)
    target, ck = os.path.join(tmp_dir, "target"), os.path.join(tmp_dir, "ck")
    for i in range(2):
        _land(staged, landing, i)
    live.stream_clean_deliveries(spark, landing, target, ck, max_files_per_trigger=1).awaitTermination()
    for i in range(2, 4):
        _land(staged, landing, i)
    live.stream_clean_deliveries(spark, landing, target, ck, max_files_per_trigger=1).awaitTermination()
    got = live.cleaned_deliveries(spark, target)
    assert got.count() == got.select("order_id").distinct().count()
    assert bag(got) == bag(cleaning.clean_deliveries(raw))


def test_courier_outcomes_stream_ignores_resent_rows(spark, tmp_dir):
    raw = read_feed(spark, os.path.join(data_dir(), "sf0.001"), "runner_orders")
    staged, landing = os.path.join(tmp_dir, "staged"), os.path.join(tmp_dir, "landing")
    _write_parts(spark, raw.unionByName(raw.limit(80)), staged, 3)
    target, ck = os.path.join(tmp_dir, "target"), os.path.join(tmp_dir, "ck")
    for i in range(3):
        _land(staged, landing, i)
        live.stream_clean_deliveries(spark, landing, target, ck).awaitTermination()
    runs = cleaning.clean_deliveries(raw)
    expected = runs.groupBy("runner_id").agg(F.count(F.lit(1)).alias("n_orders"),
                                             F.count_if(F.col("cancellation").isNotNull()).alias("n_cancelled"))
    assert bag(live.courier_outcomes(live.cleaned_deliveries(spark, target))) == bag(expected)


def test_member_points_stream_counts_late_rows(spark, tmp_dir):
    folder = os.path.join(data_dir(), "sf0.001")
    purchases, menu = read_feed(spark, folder, "purchases"), read_feed(spark, folder, "menu")
    staged, landing = os.path.join(tmp_dir, "staged"), os.path.join(tmp_dir, "landing")
    early = purchases.where(F.col("order_date") >= F.lit("2021-06-01").cast("date"))
    late = purchases.where(~(F.col("order_date") >= F.lit("2021-06-01").cast("date"))
                           | F.col("order_date").isNull())
    early.coalesce(1).write.parquet(os.path.join(staged, "part0"))
    late.coalesce(1).write.parquet(os.path.join(staged, "part1"))
    target, ck = os.path.join(tmp_dir, "target"), os.path.join(tmp_dir, "ck")
    for i in range(2):
        _land(staged, landing, i)
        live.stream_member_points(spark, landing, menu, target, ck).awaitTermination()
    assert bag(live.member_points(spark, target)) == bag(loyalty.loyalty_points(purchases, menu))


def test_order_volume_stream_counts_lines_up_to_72_hours_late(spark, tmp_dir):
    schema = "order_id bigint, customer_id bigint, pizza_id bigint, exclusions string, extras string, order_time timestamp_ntz"
    t0 = dt.datetime(2021, 3, 1, 10, 15)
    first = spark.createDataFrame([(1, 1, 1, None, None, t0), (1, 1, 2, None, None, t0),
                                   (2, 1, 1, None, None, t0 + dt.timedelta(hours=72))], schema)
    # made-up late line: order 3 is placed in the first hour but arrives 72 hours later
    second = spark.createDataFrame([(3, 1, 1, None, None, t0 + dt.timedelta(minutes=30)),
                                    (4, 1, 1, None, None, None)], schema)
    landing = os.path.join(tmp_dir, "landing")
    target, ck = os.path.join(tmp_dir, "target"), os.path.join(tmp_dir, "ck")
    first.coalesce(1).write.parquet(os.path.join(landing, "a"))
    live.stream_order_volume(spark, os.path.join(landing, "*"), target, ck).awaitTermination()
    second.coalesce(1).write.parquet(os.path.join(landing, "b"))
    live.stream_order_volume(spark, os.path.join(landing, "*"), target, ck).awaitTermination()
    got = {r.window_start: (r.n_items, r.n_orders) for r in live.order_volume(spark, target).collect()}
    assert got == {dt.datetime(2021, 3, 1, 10): (3, 2), dt.datetime(2021, 3, 4, 10): (1, 1)}


ORDER_LINES = "order_id bigint, customer_id bigint, pizza_id bigint, exclusions string, extras string, order_time timestamp_ntz"
DISPATCHES = "order_id bigint, runner_id bigint, pickup_time string, distance string, duration string, cancellation string"


@pytest.mark.parametrize("first", ["lines", "deliveries"])
def test_order_status_whichever_stream_runs_ahead(spark, tmp_dir, first):
    """Orders made up for the test: 1 delivered, 2 cancelled, 3 waiting, 4 dispatched without lines."""
    t = [dt.datetime(2021, 3, 1, 10, m) for m in range(3)]
    lines = [[(1, 1, 1, None, None, t[1]), (1, 1, 1, None, None, t[1]), (3, 1, 1, None, None, None)],
             [(1, 1, 2, None, None, t[0]), (2, 1, 1, None, None, t[2])]]
    deliveries = [[(1, 7, None, None, None, "null"), (4, 7, None, None, None, None)],
                  [(1, 7, None, None, None, "null"), (2, 8, None, None, None, "Customer Cancellation")]]
    folders = {name: os.path.join(tmp_dir, name) for name in ("lines", "deliveries")}
    target, ck = os.path.join(tmp_dir, "target"), os.path.join(tmp_dir, "ck")
    for name, schema in (("lines", ORDER_LINES), ("deliveries", DISPATCHES)):
        spark.createDataFrame([], schema).write.parquet(os.path.join(folders[name], "none"))

    def land(name, part):
        rows, schema = (lines, ORDER_LINES) if name == "lines" else (deliveries, DISPATCHES)
        spark.createDataFrame(rows[part], schema).coalesce(1).write.parquet(os.path.join(folders[name], str(part)))
        live.stream_order_news(spark, os.path.join(folders["lines"], "*"), os.path.join(folders["deliveries"], "*"), target, ck).awaitTermination()

    other = "deliveries" if first == "lines" else "lines"
    land(first, 0)
    if first == "lines":
        assert set(map(tuple, live.order_status(spark, target).collect())) == {(1, t[1], 2, None, "waiting"), (3, None, 1, None, "waiting")}
    for name, part in ((first, 1), (other, 0), (other, 1)):
        land(name, part)
    assert bag(live.order_status(spark, target)) == Counter([(1, t[0], 3, 7, "delivered"), (2, t[2], 1, 8, "cancelled"), (3, None, 1, None, "waiting")])


def test_a_repeated_micro_batch_of_orders_counts_once(spark, tmp_dir):
    """A query stopped after its sink was written, but before its progress was noted, stores that micro-batch again."""
    folder = os.path.join(data_dir(), "sf0.001")
    files = [os.path.join(folder, f"{name}.parque[t]") for name in ("customer_orders", "runner_orders")]
    target, ck = os.path.join(tmp_dir, "target"), os.path.join(tmp_dir, "ck")
    live.stream_order_news(spark, *files, target, ck).awaitTermination()
    first = bag(live.order_status(spark, target))
    for note in ("0", ".0.crc"):
        os.remove(os.path.join(ck, "commits", note))
    live.stream_order_news(spark, *files, target, ck).awaitTermination()
    assert bag(live.order_status(spark, target)) == first


def test_stream_jobs_resume_on_rerun(spark):
    from pantry.plans import live as live_jobs
    folder = os.path.join(data_dir(), "sf0.001")
    first = bag(live_jobs.stream_courier_outcomes(spark, folder))
    again = bag(live_jobs.stream_courier_outcomes(spark, folder))
    assert first == again and sum(n for _, n, _ in first) > 0
