"""Studies of outages compared with plain versions on made-up rows."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import defaultdict

import pytest

from voltgrid.plans import intervals, studies


def at(text):
    return dt.datetime.fromisoformat(text)


def test_time_out_counts_overlaps_once(spark):
    chance = random.Random(3)
    begin = at("2024-10-20T00:00:00")
    rows = []
    for _ in range(60):
        start = begin + dt.timedelta(minutes=chance.randrange(60 * 24 * 60))
        rows.append((chance.choice(["A", "a "]), "NSW1", start, start + dt.timedelta(minutes=chance.choice([-5, 0, 30, 600, 60000]))))
    rows += [rows[2], ("A", "NSW1", begin, None), ("B", None, at("2024-11-30T23:00:00"), at("2024-12-01T00:00:00")), ("C", "SA1", at("2024-12-31T00:00:00"), at("2999-01-01T00:00:00"))]
    minutes, summed = defaultdict(set), defaultdict(int)
    for name, region, start, end in rows:
        while end and start < min(end, at("2025-01-01T00:00:00")):
            key = (name, start.date().replace(day=1), region)
            minutes[key].add(start)
            summed[key] += 1
            start += dt.timedelta(minutes=1)
    outages = spark.createDataFrame(rows, "SUBSTATIONID string, RegionID string, STARTTIME timestamp_ntz, ENDTIME timestamp_ntz")
    found = {tuple(r[:3]): tuple(r[3:]) for r in studies.unavailability(outages).collect()}
    days = {10: 31, 11: 30, 12: 31}
    assert found == {k: (len(m), summed[k], pytest.approx(len(m) / 1440 / days[k[1].month])) for k, m in minutes.items()}


def test_event_study_equals_all_pairs(spark):
    chance = random.Random(5)
    moment = lambda step: at("2023-12-30T00:00:00") + dt.timedelta(seconds=step * chance.randrange(5 * 86400 // step))
    outages = [(chance.choice(["SA1", "VIC1"]), moment(60)) for _ in range(40)] + [("SA1", at("2024-01-01T00:00:00"))] * 2 + [(None, moment(60)), ("TAS1", moment(60))]
    prices = {(moment(300), "SA1"): chance.choice([None, 10.0, 20.5]) for _ in range(50)} | {(at("2024-01-01T00:00:07"), "VIC1"): 3.0}
    demand = {(moment(300), chance.choice(["SA1", "VIC1"])): chance.random() for _ in range(50)}
    pairs = defaultdict(list)
    for when, region in {**prices, **demand}:
        for where, start in set(outages):
            if where == region and -48 * 3600 <= (seconds := (when - start).total_seconds()) < 48 * 3600:
                pairs[region, math.floor(seconds / 3600)].append((prices.get((when, region)), demand.get((when, region))))
    mean = lambda values: pytest.approx(sum(values) / len(values)) if values else None
    want = {k: (len(v), mean([p for p, _ in v if p is not None]), mean([d for _, d in v if d is not None])) for k, v in pairs.items()}
    frame = lambda rows, name: spark.createDataFrame([(*k, v) for k, v in rows.items()], f"SETTLEMENTDATE timestamp_ntz, REGIONID string, {name} double")
    study = intervals.event_study(frame(prices, "RRP"), frame(demand, "TOTALDEMAND"), spark.createDataFrame(outages, "RegionID string, STARTTIME timestamp_ntz"))
    assert {tuple(r[:2]): tuple(r[2:]) for r in study.collect()} == want
    # Readings and events grow with the reports, so no side of the join may pass through the driver.
    assert "BroadcastHashJoin" not in study._jdf.queryExecution().executedPlan().toString()


def test_gaps_between_readings(spark):
    times = ["10:00", "10:05", "10:05", "10:25", "10:32", "10:37"]
    rows = [("P", "SA1", at(f"2024-01-01T{t}:00")) for t in times] + [("D", "SA1", at("2024-01-01T10:00:00")), ("P", "sa1", at("2024-01-01T12:00:00"))]
    found = intervals.interval_gaps(spark.createDataFrame(rows, "feed string, REGIONID string, SETTLEMENTDATE timestamp_ntz")).collect()
    assert sorted((r["LastBefore"].minute, r["FirstAfter"].minute, r["MissingIntervals"]) for r in found) == [(5, 25, 3), (25, 32, 1)]


def test_reasons_and_departures_by_weather(spark):
    day = at("2024-01-01T08:00:00")
    later = lambda minutes: day + dt.timedelta(minutes=minutes)
    rows = [("A", day, later(60), later(10), later(90), "Storm damage, STORM-Éclair 3"), ("A", day, later(60), later(-20), later(60), "maintenance"),
            ("B", day, later(60), day, later(30), "storm’s"), ("B", day, later(60), day, later(30), ""), ("B", day, later(60), day, later(30), None),
            ("C", later(9999), day, day, day, "storm")]
    outages = spark.createDataFrame(rows, "SUBSTATIONID string, STARTTIME timestamp_ntz, ENDTIME timestamp_ntz, ACTUAL_STARTTIME timestamp_ntz, ACTUAL_ENDTIME timestamp_ntz, REASON string")
    mapping = spark.createDataFrame([("A", "SA1"), ("B", "VIC1"), ("C", "SA1")], "SUBSTATIONID string, RegionID string")
    flags = spark.createDataFrame([("SA1", day.date(), True), ("VIC1", day.date(), False)], "RegionID string, Date date, ExtremeWeather boolean")
    placed = studies.with_weather(outages, mapping, flags)
    assert {tuple(r) for r in studies.plan_departures(placed).collect()} == {("SA1", True, 2, -5.0, 15.0, 0.5), ("VIC1", False, 3, 0.0, -30.0, 0.0)}
    words = {r["word"]: (r["ExtremeRows"], r["OtherRows"], r["Lift"]) for r in studies.reason_words(placed).collect()}
    assert words == {"storm": (1, 1, 1.0), "s": (0, 1, 0.0), **{w: (1, 0, 2.0) for w in ("damage", "éclair", "3", "maintenance")}}
    calm = studies.reason_words(placed.filter("not ExtremeWeather")).collect()
    assert {(r["word"], r["Lift"]) for r in calm} == {("storm", None), ("s", None)}


def test_forecasts_beat_the_regional_mean_and_never_look_ahead(spark):
    chance = random.Random(1)
    rows, level = [], 5.0
    for n in range(900):
        level = max(0.0, level + chance.gauss(0, 1))
        rows.append((dt.date(2022, 1, 1) + dt.timedelta(days=n), "SA1", round(level) or None, None if n % 9 == 0 else chance.random(), 30.0, 10.0, 50.0, 900.0))
    schema = "Date date, RegionID string, OutageCount long, Rainfall double, MaxTemp double, MinTemp double, RRP_x double, TOTALDEMAND double"
    last = rows[-1][0]
    changed = [(*r[:2], 500, *r[3:]) if r[0] == last - dt.timedelta(days=20) else r for r in rows]
    (known, features), (other, _) = (studies.forecast_features(spark.createDataFrame(r, schema)) for r in (rows, changed))
    model = studies.forecast_model(features).fit(known.filter("Date < '2024-01-01'"))
    first, second = ({r["Date"]: (r["OutageCount"], r["forecast"]) for r in model.transform(df.filter("Date >= '2024-01-01'")).collect()} for df in (known, other))
    mean = sum(r[2] or 0 for r in rows if r[0].year < 2024) / sum(r[0].year < 2024 for r in rows)
    assert sum((a - p) ** 2 for a, p in first.values()) < sum((a - mean) ** 2 for a, _ in first.values())
    differs = {day for day in first if first[day][1] != pytest.approx(second[day][1])}
    assert differs and min(differs) > last - dt.timedelta(days=20)
