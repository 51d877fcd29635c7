"""Hand-worked cases for the operators, on small rows built here."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from voltgrid.functions import bucketize, csv_fields, parse_report_ts
from voltgrid.operators.fuzzy import _score_slow, best_candidates, similarity_scores
from voltgrid.operators.stats import box_stats, corr_matrix, t_two_sided_p, welch_ttest
from voltgrid.operators.timeseries import interpolate_linear, rolling_std, streak_flag
from voltgrid.plans.outages import daily_outages, outage_days
from voltgrid.plans.panel import RAIN_EDGES, RAIN_LABELS


def _series(spark, values, name="v"):
    rows = [("A", i, v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, f"k string, t int, {name} double")


def test_interpolation_fills_between_and_after_but_not_before(spark):
    df = _series(spark, [None, 1.0, None, None, 4.0, None])
    out = interpolate_linear(df, ["v"], ["k"], "t").orderBy("t").collect()
    assert [r["v"] for r in out] == [None, 1.0, 2.0, 3.0, 4.0, 4.0]


def test_interpolation_keeps_observed_values_and_separates_series(spark):
    rows = [("A", 0, 5.0), ("A", 1, None), ("A", 2, 7.0), ("B", 0, None), ("B", 1, 10.0)]
    df = spark.createDataFrame(rows, "k string, t int, v double")
    out = {(r["k"], r["t"]): r["v"] for r in interpolate_linear(df, ["v"], ["k"], "t").collect()}
    assert out == {("A", 0): 5.0, ("A", 1): 6.0, ("A", 2): 7.0, ("B", 0): None, ("B", 1): 10.0}


def test_heatwave_needs_three_hot_rows(spark):
    df = _series(spark, [36.0, 37.0, 38.0, 39.0, 35.0, None])
    out = df.withColumn("f", streak_flag(F.col("v") > 35, ["k"], "t", 3)).orderBy("t").collect()
    assert [r["f"] for r in out] == [False, False, True, True, False, False]


def test_rolling_std_needs_two_values(spark):
    df = _series(spark, [1.0, 3.0, None, None])
    out = df.withColumn("s", rolling_std("v", ["k"], "t", 3, 2)).orderBy("t").collect()
    got = [r["s"] for r in out]
    assert got[0] is None and got[3] is None
    assert math.isclose(got[1], math.sqrt(2)) and math.isclose(got[2], math.sqrt(2))


def test_rainfall_bins_are_left_closed(spark):
    df = spark.createDataFrame([(0.0,), (5.0,), (249.9,), (250.0,), (None,)], "r double")
    out = df.select(bucketize("r", RAIN_EDGES, RAIN_LABELS).alias("b")).collect()
    assert [r["b"] for r in out] == ["0-5", "5-10", "150+", None, None]


def _outages(spark, rows):
    return spark.createDataFrame(
        [("S1", "NSW1", s, e) for s, e in rows],
        "SUBSTATIONID string, RegionID string, STARTTIME timestamp_ntz, ENDTIME timestamp_ntz",
    )


def test_outage_minutes_split_equally_over_days(spark):
    d = dt.datetime
    cases = [
        ((d(2020, 1, 1, 23), d(2020, 1, 2, 2)), [90.0, 90.0]),
        ((d(2020, 1, 1, 12), d(2020, 1, 2, 0)), [360.0, 360.0]),
        ((d(2020, 1, 1, 10), d(2020, 1, 1, 9)), [-60.0]),
        ((d(2020, 1, 2, 10), d(2020, 1, 1, 9)), []),
        ((d(2020, 1, 2, 10), None), []),
    ]
    for (s, e), want in cases:
        got = outage_days(_outages(spark, [(s, e)])).orderBy("Date").collect()
        assert [r["DurationMinutes"] for r in got] == want


def test_outage_days_conserve_minutes_and_count_repeats(spark):
    d = dt.datetime
    rows = [(d(2020, 3, 1, 6), d(2020, 3, 9, 17, 13)), (d(2020, 3, 1, 6), d(2020, 3, 9, 17, 13))]
    days = outage_days(_outages(spark, rows))
    total = days.agg(F.sum("DurationMinutes")).first()[0]
    assert math.isclose(total, 2 * (8 * 1440 + 11 * 60 + 13))
    daily = daily_outages(days).filter(F.col("Date") == dt.date(2020, 3, 1)).first()
    assert daily["OutageCount"] == 2


def test_exact_quantile_is_linear(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (10.0,)], "x double")
    assert math.isclose(df.agg(F.percentile("x", 0.9)).first()[0], 8.4)


def test_correlation_is_pairwise_complete_and_null_when_constant(spark):
    df = spark.createDataFrame([(1.0, 1.0, 5.0), (2.0, 2.0, 5.0), (3.0, None, 5.0), (4.0, 4.0, 5.0)],
                               "a double, b double, c double")
    out = {(r["var1"], r["var2"]): (r["corr"], r["n_pairs"]) for r in corr_matrix(df, ["a", "b", "c"]).collect()}
    assert math.isclose(out[("a", "b")][0], 1.0) and out[("a", "b")][1] == 3
    assert out[("a", "c")][0] is None
    assert out[("a", "a")][0] == 1.0
    assert out[("b", "a")] == out[("a", "b")]


def test_welch_ttest_hand_case(spark):
    rows = [(False, 1.0), (False, 2.0), (False, 3.0), (True, 2.0), (True, 4.0), (True, 6.0)]
    df = spark.createDataFrame(rows, "flag boolean, x double")
    r = welch_ttest(df, "flag", ["x"]).first()
    assert math.isclose(r["t"], -1.5492, abs_tol=1e-4)
    assert math.isclose(r["df"], 2.9412, abs_tol=1e-4)
    assert 0.2 < r["p_value"] < 0.25


def test_t_tail_probability_matches_known_values():
    # Two-sided p of t = 2.0 with 10 degrees of freedom, and of t = 0.
    assert math.isclose(t_two_sided_p(2.0, 10.0), 0.07338803, abs_tol=1e-7)
    assert math.isclose(t_two_sided_p(0.0, 5.0), 1.0)


def test_box_stats_whiskers_and_outliers(spark):
    vals = [1.0, 2.0, 3.0, 4.0, 100.0]
    df = spark.createDataFrame([(True, v) for v in vals] + [(False, None)], "g boolean, v double")
    rows = box_stats(df, ["g"], "v").collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r["n"], r["q1"], r["median"], r["q3"]) == (5, 2.0, 3.0, 4.0)
    assert (r["whisker_low"], r["whisker_high"], r["n_outliers"]) == (1.0, 4.0, 1)


def test_similarity_scores_worked_examples():
    got = similarity_scores(["mtarvel", "h11kelbro", ""], ["mountarvel", "kelbro"])
    assert got[0, 0] == 82 and got[1, 1] == 90
    assert (got[2] == 0).all()


def test_vectorised_scores_equal_the_plain_dynamic_program():
    rng = np.random.default_rng(3)
    alphabet = list("abcdekmnt012")
    qs = ["".join(rng.choice(alphabet, rng.integers(0, 15))) for _ in range(60)]
    cs = ["".join(rng.choice(alphabet, rng.integers(0, 26))) for _ in range(60)]
    got = similarity_scores(qs, cs)
    for i, q in enumerate(qs):
        for j, c in enumerate(cs):
            assert got[i, j] == _score_slow(q, c)


def test_the_letter_bound_never_loses_the_best_candidate():
    rng = np.random.default_rng(5)
    name = lambda longest: "".join(rng.choice(list("aabcdeeklmnorst12"), rng.integers(0, longest)))
    stations = [name(30) for _ in range(400)] + [name(150) for _ in range(3)] + ["kelbro", "kelbro"]
    ids = ["", "kelbro", name(100) + "x" * 70] + [s[:9] + name(4) for s in stations[:60]]
    best, found, scored = best_candidates(ids, stations)
    scores = similarity_scores(ids, stations)
    assert (best == scores.argmax(axis=1)).all() and (found == scores.max(axis=1)).all()
    assert scored < scores.size / 3


def test_csv_fields_respect_quotes_and_carriage_returns(spark):
    # Made-up report lines for the test.
    lines = ['D,"a, b","q""r",,7\r', ',x,', 'C,"END OF REPORT",3']
    df = spark.createDataFrame([(s,) for s in lines], "line string")
    got = [r["f"] for r in df.select(csv_fields("line").alias("f")).collect()]
    assert got == [["D", "a, b", 'q"r', "", "7"], ["", "x", ""], ["C", "END OF REPORT", "3"]]


def test_report_times_parse_strictly(spark):
    texts = ["2020/02/28 10:00:00", "2020/02/30 10:00:00", "TBA", "2999/01/01 00:00:00", None]
    df = spark.createDataFrame([(s,) for s in texts], "s string")
    got = [r["t"] for r in df.select(parse_report_ts("s").alias("t")).collect()]
    assert got == [dt.datetime(2020, 2, 28, 10), None, None, None, None]


def test_report_times_are_taken_apart_once(spark):
    text = ["2020/02/29 12:30:15", "2020/02/30 00:00:00", "2020/01/01 24:00:00", "2020/12/31 23:59:60", "2999/01/01 00:00:00", "2020-01-01 00:00:00", "TBA", None]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(text)], "i int, t string")
    parsed = rows.select("i", parse_report_ts("t").alias("at"))
    assert [r["at"] for r in parsed.orderBy("i").collect()] == [
        dt.datetime(2020, 2, 29, 12, 30, 15), None, None, dt.datetime(2021, 1, 1), None, None, None, None]
    # Splitting the text for every part made up most of the time that outage reports took.
    assert "split(" not in parsed._jdf.queryExecution().optimizedPlan().toString()
