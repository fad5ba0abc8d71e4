"""Approximate reports against brute-force exact answers on the shared tables."""

import math
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from pantry.plans import delivery, loyalty as lj
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def folder():
    return os.path.join(data_dir(), "sf0.01")


def test_daily_customers_within_five_percent(spark, folder):
    est = {r.order_date: r.n_customers for r in lj.approx_daily_customers(spark, folder).collect()}
    purchases = spark.read.parquet(f"{folder}/purchases.parquet")
    exact = {r.order_date: r.n for r in purchases.where(F.col("order_date").isNotNull())
             .groupBy("order_date").agg(F.countDistinct("customer_id").alias("n")).collect()}
    assert est.keys() == exact.keys()
    assert all(abs(est[d] - exact[d]) <= 0.05 * exact[d] for d in exact)


def _exact_quantile(values, q):
    values = sorted(values)
    need = q * len(values)
    for i, v in enumerate(values):
        if i + 1 >= need:
            return v


def test_duration_quantiles_within_rank_error(spark, folder):
    got = {r.runner_id: r for r in delivery.approx_duration_quantiles(spark, folder).collect()}
    runs = delivery.runs(spark, folder).where(F.col("cancellation").isNull() & F.col("duration_mins").isNotNull())
    per = {}
    for r in runs.select("runner_id", "duration_mins").collect():
        per.setdefault(r.runner_id, []).append(r.duration_mins)
    assert got.keys() == per.keys()
    for rid, values in per.items():
        values.sort()
        n = len(values)
        assert got[rid].n == n
        for q, v in ((0.5, got[rid].median_mins), (0.9, got[rid].p90_mins)):
            exact = _exact_quantile(values, q)
            assert v in values
            lo, hi = values.index(v), n - 1 - values[::-1].index(v)
            rank = values.index(exact)
            assert min(abs(lo - rank), abs(hi - rank)) <= math.ceil(0.01 * n)


def test_top_toppings_membership_and_counts(spark, folder):
    got = {r.topping_id: r.est_count for r in delivery.approx_top_toppings(spark, folder).collect()}
    ids = Counter(r.topping_id for r in delivery.explode_modifiers(spark, folder).collect())
    total = sum(ids.values())
    must = {i for i, c in ids.items() if c >= 0.01 * total}
    never = {i for i, c in ids.items() if c < 0.009 * total}
    assert must <= got.keys() and not (got.keys() & never)
    assert all(abs(got[i] - ids[i]) <= 0.001 * total for i in got)


def test_duration_model_against_closed_form(spark, folder):
    m = delivery.delivery_duration_model(spark, folder).first()
    runs = delivery.runs(spark, folder).where(
        F.col("cancellation").isNull() & (F.col("distance_km") > 0) & (F.col("duration_mins") > 0))
    pts = [(r.distance_km, float(r.duration_mins)) for r in runs.collect()]
    n = len(pts)
    mx = sum(x for x, _ in pts) / n
    my = sum(y for _, y in pts) / n
    sxx = sum((x - mx) ** 2 for x, _ in pts)
    sxy = sum((x - mx) * (y - my) for x, y in pts)
    slope = sxy / sxx
    intercept = my - slope * mx
    sse = sum((y - intercept - slope * x) ** 2 for x, y in pts)
    sst = sum((y - my) ** 2 for _, y in pts)
    assert m.n_rows == n
    assert m.slope == pytest.approx(slope) and m.intercept == pytest.approx(intercept)
    assert m.r2 == pytest.approx(1 - sse / sst)
