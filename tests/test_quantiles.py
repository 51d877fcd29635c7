"""Quantiles by narrowing against ``percentile`` on small made-up groups."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from voltgrid.operators.quantiles import exact_quantiles
from voltgrid.operators.stats import box_stats
from voltgrid.plans.market import dispatch_price_intervals, interval_price_box

FRACTIONS = [0.0, 0.25, 0.5, 0.9, 1.0]


@pytest.fixture(scope="module")
def readings(spark):
    rng = random.Random(4)
    rows = [("spread", rng.gauss(50, 300)) for _ in range(700)]
    rows += [("ties", float(rng.randint(0, 3))) for _ in range(400)]
    rows += [("outlier", x) for x in [*(rng.random() for _ in range(99)), 1e300, -1e300]]
    rows += [(None, 2.0), (None, 5.0), ("one", 7.5), ("none", None), ("ties", None)]
    return spark.createDataFrame(rows, "k string, v double")


@pytest.mark.parametrize("steps", [3, 4096])
def test_narrowing_equals_percentile(readings, steps):
    found = {r["k"]: (r["n"], r["quantiles"]) for r in exact_quantiles(readings, ["k"], "v", FRACTIONS, steps).collect()}
    expected = readings.filter("v is not null").groupBy("k").agg(F.count("v").alias("n"), F.percentile("v", F.array(*map(F.lit, FRACTIONS))).alias("q"))
    expected = {r["k"]: (r["n"], r["q"]) for r in expected.collect()}
    assert found.keys() == expected.keys() and "none" not in found
    for key, (n, quantiles) in expected.items():
        assert found[key][0] == n and found[key][1] == pytest.approx(quantiles, rel=1e-12)


def test_no_values_give_no_groups(readings):
    assert exact_quantiles(readings.filter("k = 'none'"), ["k"], "v", [0.5]).count() == 0


def test_box_statistics_do_not_depend_on_the_way(readings):
    known = readings.filter("k in ('spread', 'ties', 'one')")
    assert sorted(box_stats(known, ["k"], "v", large_groups=True).collect()) == sorted(box_stats(known, ["k"], "v").collect())


def test_price_boxes_cover_all_intervals(spark, sf0001):
    expected = {r["REGIONID"]: r for r in dispatch_price_intervals(spark, sf0001).groupBy("REGIONID").agg(
        F.count("RRP").alias("n"), F.percentile("RRP", 0.25).alias("q1"), F.median("RRP").alias("median")).collect() if r["n"]}
    found = {r["REGIONID"]: r for r in interval_price_box(spark, sf0001).collect()}
    assert found.keys() == expected.keys() and len(found) > 1
    for region, r in expected.items():
        assert found[region]["n"] == r["n"] and (found[region]["q1"], found[region]["median"]) == pytest.approx((r["q1"], r["median"]))
