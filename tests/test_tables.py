"""Round trips of the general table operations through fresh folders."""

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pantry.operators.cleaning import normalize_nulls
from pantry.sources import (
    append_rows, load_typed, materialize, read_table, refresh_table, release, retype_column, scan_table,
    update_columns,
)
from pantry.sources.feeds import FEED_SCHEMAS


def bag(df):
    return Counter(tuple(r) for r in df.collect())


def test_load_typed_converts_text_and_fails_on_bad_values(spark):
    raw = spark.createDataFrame([("1", "Bacon", "x")], "topping_id string, topping_name string, extra string")
    typed = load_typed(raw, FEED_SCHEMAS["pizza_toppings"])
    assert typed.schema == FEED_SCHEMAS["pizza_toppings"] and typed.first() == (1, "Bacon")
    bad = spark.createDataFrame([("one", "Bacon")], "topping_id string, topping_name string")
    with pytest.raises(Exception):
        load_typed(bad, FEED_SCHEMAS["pizza_toppings"]).collect()
    assert load_typed(bad, FEED_SCHEMAS["pizza_toppings"], strict=False).first() == (None, "Bacon")


def test_refresh_append_and_scan(spark, tmp_dir):
    path = os.path.join(tmp_dir, "deliveries")
    first = spark.createDataFrame([(1, 20.0), (2, 13.4)], "order_id bigint, distance_km double")
    refresh_table(first, path)
    # appended columns arrive in another order and as text; they are matched by name and typed
    more = spark.createDataFrame([("7.5", "3")], "distance_km string, order_id string")
    append_rows(more, path)
    assert bag(read_table(spark, path)) == Counter([(1, 20.0), (2, 13.4), (3, 7.5)])
    assert scan_table(spark, path, ["order_id"]).columns == ["order_id"]
    refresh_table(first.limit(1), path)
    assert read_table(spark, path).count() == 1


def test_update_and_retype(spark):
    df = spark.createDataFrame([(1, "10"), (2, "20")], "k bigint, v string")
    upd = update_columns(df, {"v": F.lit("0")}, where=F.col("k") == 2)
    assert bag(upd) == Counter([(1, "10"), (2, "0")])
    r = retype_column(df, "v", T.IntegerType())
    assert r.columns == ["k", "v"] and dict(r.dtypes)["v"] == "int" and bag(r) == Counter([(1, 10), (2, 20)])


def test_normalize_nulls(spark):
    df = spark.createDataFrame([("null ", "NULL"), ("", "x"), ("  ", " 3")], "a string, b string")
    assert [tuple(r) for r in normalize_nulls(df, ["a", "b"]).collect()] == [(None, None), (None, "x"), (None, " 3")]


def test_materialize_and_release(spark):
    df = spark.range(5)
    materialize(df, "five_rows")
    assert spark.table("five_rows").count() == 5
    release(spark, "five_rows")
    assert not spark.catalog.tableExists("five_rows")
