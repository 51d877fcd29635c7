"""The panel, its flags and the findings on a few made-up days, with results worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from voltgrid import feeds as fd
from voltgrid.operators.stats import text_profile
from voltgrid.plans import audits, findings, market, outages
from voltgrid.plans import panel as pn
from voltgrid.sources.reports import dropped_interval_lines, market_catalog

D1, D2, D3, D4 = dt.date(2020, 1, 1), dt.date(2020, 1, 2), dt.date(2020, 1, 3), dt.date(2020, 7, 4)
DAYS = [  # Date, RegionID, MaxTemp, Rainfall, OutageCount, TotalDurationMinutes, RRP_x, TOTALDEMAND
    (D1, "NSW1", 36.0, 0.0, 2, 100.0, 10.0, 1000.0),
    (D2, "NSW1", 37.0, 4.0, None, None, 20.0, 2000.0),
    (D3, "NSW1", 38.0, 8.0, 0, 0.0, 40.0, 3000.0),
    (D4, "NSW1", 15.0, None, 4, 300.0, None, 4000.0),
    (D1, "VIC1", 20.0, 5.0, 1, 50.0, 5.0, 500.0),
]


@pytest.fixture
def panel(spark, monkeypatch):
    days = spark.createDataFrame(DAYS, "Date date, RegionID string, MaxTemp double, Rainfall double, OutageCount long, "
                                       "TotalDurationMinutes double, RRP_x double, TOTALDEMAND double")
    rest = {c: F.lit(None).cast("double") for c in pn.RETURNED if c not in days.columns}
    monkeypatch.setattr(pn, "study_panel", lambda spark, data_dir: days.withColumns(rest))
    return days.withColumns(rest)


def by_key(df, keys, *values):
    """The rows as a dictionary; doubles rounded to six places."""
    tidy = lambda v: round(v, 6) if isinstance(v, float) else v
    rows = [tuple(map(tidy, r)) for r in df.select(*keys, *values).collect()]
    found = {r[:len(keys)] if len(keys) > 1 else r[0]: r[len(keys):] if len(values) > 1 else r[-1] for r in rows}
    assert len(found) == len(rows)
    return found


DAY = ["Date", "RegionID"]


def test_flags(panel):
    flags = by_key(pn.add_flags(panel), DAY, "RainfallBin", "OutageDay", "HeatwaveFlag", "HeavyRainFlag", "ExtremeWeather",
                   "Month", "MonthYear")
    assert flags == {
        (D1, "NSW1"): ("0-5", True, False, False, False, 1, "2020-01"),
        (D2, "NSW1"): ("0-5", False, False, False, False, 1, "2020-01"),
        (D3, "NSW1"): ("5-10", False, True, True, True, 1, "2020-01"),  # third hot day; 8 mm over the quantile of 7.2
        (D4, "NSW1"): (None, True, False, False, False, 7, "2020-07"),
        (D1, "VIC1"): ("5-10", True, False, False, False, 1, "2020-01"),  # equal to its region's quantile
    }


def test_high_duration_and_lags_and_volatility(spark, panel):
    high = by_key(findings.high_duration_days(spark, ""), DAY, "duration_p75", "HighDurationDay")
    assert high == {(d, r): (150.0, d == D4) for d, r, *_ in DAYS}
    lags = by_key(findings.weather_outage_lags(spark, ""), DAY, "Rainfall_Lag1", "Rainfall_Lag2", "MaxTemp_Lag3", "Outage_Lag1", "Outage_Lag2")
    assert lags[D3, "NSW1"] == (4.0, 0.0, None, None, 2)
    assert lags[D4, "NSW1"] == (8.0, 4.0, 36.0, 0, None)
    assert lags[D1, "VIC1"] == (None,) * 5
    spread = by_key(findings.price_volatility(spark, ""), DAY, "RRP_x_volatility", "OutageOccurred")
    assert spread[D1, "NSW1"] == (None, True) and spread[D2, "NSW1"] == (7.071068, False)


def test_pivots_and_monthly_trends(spark, panel):
    counts = by_key(findings.daily_outage_count_pivot(spark, ""), ["Date"], *fd.REGIONS)
    assert counts[D1] == (2, None, None, None, 1) and counts[D2] == (0, None, None, None, None)
    assert by_key(findings.daily_outage_minutes_pivot(spark, ""), ["Date"], "NSW1") == {D1: 100.0, D2: 0.0, D3: 0.0, D4: 300.0}
    month = ["MonthYear", "RegionID"]
    jan, jul, vic = ("2020-01", "NSW1"), ("2020-07", "NSW1"), ("2020-01", "VIC1")
    assert by_key(findings.monthly_outage_trend(spark, ""), month, "OutageCount") == {jan: 2, jul: 4, vic: 1}
    assert by_key(findings.monthly_price_trend(spark, ""), month, "mean_RRP_x") == {jan: 23.333333, jul: None, vic: 5.0}
    assert by_key(findings.monthly_demand_trend(spark, ""), month, "mean_TOTALDEMAND") == {jan: 2000.0, jul: 4000.0, vic: 500.0}


def test_rainfall_findings(spark, panel):
    bins = by_key(findings.rainfall_bin_outages(spark, ""), ["RainfallBin"], "mean_outage_count", "n_days")
    assert bins == {b: (None, 0) for b in pn.RAIN_LABELS} | {"0-5": (2.0, 1), "5-10": (0.5, 2)}
    scatter = by_key(findings.rainfall_outage_scatter(spark, ""), ["RegionID", "Rainfall", "OutageCount"], "n_days")
    assert scatter == {("NSW1", 0.0, 2): 1, ("NSW1", 8.0, 0): 1, ("VIC1", 5.0, 1): 1}
    assert by_key(findings.regional_rainfall_p90(spark, ""), ["RegionID"], "rainfall_p90", "n") == {"NSW1": (7.2, 3), "VIC1": (5.0, 1)}


def test_profile_missingness_and_cohorts(spark, panel):
    stats = by_key(findings.panel_profile(spark, ""), ["column_name"], "count", "mean", "min", "p50", "max")
    assert stats["Rainfall"] == (4, 4.25, 0.0, 4.5, 8.0) and stats["MinTemp"] == (0, None, None, None, None)
    missing = by_key(findings.panel_missingness(spark, ""), ["column_name"], "year", "n_rows", "null_count", "null_rate")
    assert missing["Rainfall"] == (2020, 5, 1, 0.2) and missing["Date"] == (2020, 5, 0, 0.0)
    demand = by_key(findings.demand_by_outage_day(spark, ""), ["OutageDay"], "mean_demand", "std_demand", "n")
    assert demand[False] == (2500.0, 707.106781, 2) and demand[True][::2] == (1833.333333, 3)


def test_correlations(spark, panel):
    pair = ["var1", "var2"]
    seasons = by_key(findings.seasonal_weather_outage_corr(spark, ""), ["season", *pair], "corr", "n_pairs")
    assert seasons["summer", "Rainfall", "OutageCount"] == (-0.989743, 3)
    assert seasons["winter", "Rainfall", "OutageCount"] == (None, 0)
    lagged = by_key(findings.lagged_weather_outage_corr(spark, ""), pair, "corr", "n_pairs")
    assert lagged["Rainfall_Lag1", "OutageCount"] == (1.0, 2)
    prices = by_key(findings.outage_price_lag_corr(spark, ""), ["RegionID", "lag"], "corr", "n_pairs")
    assert prices == {("NSW1", 1): (None, 1), ("NSW1", 2): (None, 1), ("VIC1", 1): (None, 0), ("VIC1", 2): (None, 0)}


def test_panel_keeps_days_that_only_one_side_has(spark):
    def daily(feed, measure, *rows):
        schema = "DATE date, REGIONID string, " + ", ".join(f"{m} double" for m in feed.daily_measures)
        return spark.createDataFrame([(d, r, *(v if m == measure else None for m in feed.daily_measures)) for d, r, v in rows], schema)

    weather = spark.createDataFrame([(D3, "SA1", 1.0, 2.0, 3.0)], "Date date, RegionID string, MinTemp double, MaxTemp double, Rainfall double")
    outage = spark.createDataFrame([(D1, "NSW1", 7, 70.0)], "Date date, RegionID string, OutageCount long, TotalDurationMinutes double")
    built = pn.build_panel(weather, outage, daily(fd.DISPATCH_PRICE, "RRP", (D1, "NSW1", 1.0)),
                           daily(fd.TRADING_PRICE, "RRP", (D1, "NSW1", 2.0), (D2, "VIC1", 3.0)),
                           daily(fd.REGION_SUMMARY, "TOTALDEMAND", (D2, "VIC1", 4.0)))
    assert len(built.columns) == 2 + 85
    assert by_key(built, DAY, "MaxTemp", "OutageCount", "RRP_x", "RRP_y", "TOTALDEMAND") == {
        (D1, "NSW1"): (None, 7, 1.0, 2.0, None), (D2, "VIC1"): (None, None, None, 3.0, 4.0), (D3, "SA1"): (2.0, None, None, None, None)}


def report(name, header, *rows):
    return [(name, i, line) for i, line in enumerate(["C,made up", header, *rows], 1)]


@pytest.mark.parametrize("job, dataset, measure", [
    (market.daily_region_summary, "DISPATCHREGIONSUM", "TOTALDEMAND"), (market.daily_trading_price, "TRADINGPRICE", "RRP")])
def test_daily_market_jobs(spark, tmp_path, job, dataset, measure):
    lines = report(f"PUBLIC_ARCHIVE#{dataset}#FILE001#202001010000.CSV", f"I,A,B,1,REGIONID,{measure},SETTLEMENTDATE",
                   'D,A,B,1,NSW1,10,"2020/01/01 12:00:00"', 'D,A,B,1,NSW1,30,"2020/01/01 12:05:00"',
                   'D,A,B,1,NSW1,,"2020/01/01 12:10:00"', 'D,A,B,1,NSW1,5,"2020/01/02 00:00:00"', "C,END,6")
    spark.createDataFrame(lines, "file_name string, line_no int, line string").write.parquet(str(tmp_path / "report_lines.parquet"))
    assert by_key(job(spark, str(tmp_path)), ["DATE", "REGIONID"], measure) == {(D1, "NSW1"): 20.0, (D2, "NSW1"): 5.0}


def outage_rows(spark, *rows):
    """Made-up outage report rows; columns not named are null."""
    columns = ["SETROWID", "RESUBMITOUTAGEID", *outages.KEPT_COLUMNS]
    return spark.createDataFrame([tuple({"SETROWID": "D", **r}.get(c) for c in columns) for r in rows],
                                 ", ".join(f"{c} string" for c in columns))


def test_outage_job_finds_the_region_of_the_nearest_station(spark, tmp_path):
    day = {"STARTTIME": "2020/01/01 12:00:00", "ENDTIME": "2020/01/02 12:00:00"}
    outage_rows(spark, {"OUTAGEID": "1", "SUBSTATIONID": "KELBRO_N", **day}, {"OUTAGEID": "2", "SUBSTATIONID": "TARANGO", **day},
                {"OUTAGEID": "2", "SUBSTATIONID": "TARANGO", **day}, {"OUTAGEID": "3", "SUBSTATIONID": " ", **day},
                ).write.parquet(str(tmp_path / "outage_detail.parquet"))
    spark.createDataFrame([(1, "Kelbro North", "Victoria"), (2, "Tarangow", "Tasmania"), (3, "Tarango", "Western Australia")],
                          "feature_id long, name string, state string").write.parquet(str(tmp_path / "substation_gazetteer.parquet"))
    daily = by_key(outages.run_regional_outages(spark, str(tmp_path)), DAY, "OutageCount", "TotalDurationMinutes")
    assert daily == {(d, r): (n, n * 720.0) for d in (D1, D2) for r, n in (("VIC1", 1), ("TAS1", 2))}


def test_resubmissions_link_in_both_directions(spark):
    link = lambda a, b: {"OUTAGEID": a, "RESUBMITOUTAGEID": b}
    groups = audits.resubmission_groups(outage_rows(
        spark, link("5", "0"), link("4", "0"), link("5", "6"), link("6", "5"), link("7", "7"), link("8", " "), link("8", None), link(None, "8")))
    assert by_key(groups, ["OUTAGEID"], "GroupID", "GroupSize", "Superseded") == {
        "4": ("4", 3, False), "5": ("4", 3, True), "6": ("4", 3, True), "7": ("7", 1, False), "8": ("8", 1, False)}
    # Outages and groups grow with the report, so they aren't sent through the driver.
    assert "BroadcastHashJoin" not in groups._jdf.queryExecution().executedPlan().toString()


def test_reissued_prices_take_the_latest_change(spark):
    time = dt.datetime(2020, 1, 1, 12)
    rows = [(time, "NSW1", 10.0, "", None, "b", 3), (time, "NSW1", 40.0, None, "2020/01/02 00:00:00", "a", 3),
            (time, "NSW1", 10.0, None, "2020/01/01 00:00:00", "c", 3), (time, "VIC1", 1.0, "0", None, "a", 4), (time, "VIC1", 1.0, "0", None, "b", 4)]
    readings = spark.createDataFrame(rows, "SETTLEMENTDATE timestamp_ntz, REGIONID string, RRP double, INTERVENTION string, "
                                           "LASTCHANGED string, file_name string, line_no int")
    found = by_key(audits.reissued_prices(readings), ["REGIONID"], "INTERVENTION", "ReadingCount", "MeanRRP", "FirstRRP", "LatestRRP")
    assert found == {"NSW1": (None, 3, 20.0, 10.0, 40.0)}


def test_text_profile_breaks_ties_and_keeps_empty_columns(spark):
    df = spark.createDataFrame([("b", None, 1), ("a", None, 2), ("", None, 3), ("a", None, 4), ("b", None, 5)], "x string, y string, n int")
    assert by_key(text_profile(df), ["column_name"], "count", "unique", "top", "freq") == {"x": (5, 3, "a", 2), "y": (0, 0, None, None)}


def test_status_summary_counts_every_row_and_the_minutes_that_can_be_spread(spark):
    row = lambda code, end: {"OUTAGEID": "1", "SUBSTATIONID": "A", "OUTAGESTATUSCODE": code, "STARTTIME": "2020/01/02 12:00:00", "ENDTIME": end}
    clean = outages.clean_outages(outage_rows(spark, row("X", "2020/01/02 13:00:00"), row("X", "2020/01/02 11:30:00"), row("X", None),
                                              row("x", "2020/01/01 13:00:00"), row(None, "2020/01/03 12:00:00")))
    codes = spark.createDataFrame([("X", "planned"), ("X", "planned"), ("Y", "other")], "OUTAGESTATUSCODE string, STATUS_DESCRIPTION string")
    assert by_key(audits.status_summary(clean, codes), ["OUTAGESTATUSCODE"], "STATUS_DESCRIPTION", "OutageRows", "TotalDurationMinutes") == {
        "X": ("planned", 3, 30.0), "x": (None, 1, 0.0), None: (None, 1, 1440.0)}


def test_dropped_lines_are_reported_with_their_reason(spark):
    good, bad = (f"PUBLIC_ARCHIVE#DISPATCHPRICE#FILE001#20200{n}010000.CSV" for n in (1, 2))
    header = "I,A,B,1,SETTLEMENTDATE,REGIONID,RRP"
    lines = spark.createDataFrame(
        report(good, header, 'D,A,B,1,"2020/01/01 12:00:00",NSW1,1', "D,A,B,1,,,1", 'D,A,B,1,"2020/02/30 12:00:00",NSW1,1',
               'D,A,B,1,"2020/01/01 12:00:00",,1', "", "C,END,7") + report(bad, header, "D,A,B,1,,NSW1,1,2"),
        "file_name string, line_no int, line string")
    found = by_key(dropped_interval_lines(lines, market_catalog(lines)), ["file_name", "line_no"], "feed", "reason")
    assert found == {(good, n): ("DISPATCHPRICE", reason) for n, reason in ((4, "bad_time"), (5, "bad_time"), (6, "no_region"), (7, "bad_time"))}


def test_match_recall_keeps_ids_without_a_shared_trigram(spark):
    ids = spark.createDataFrame([("KELBRO",), ("KE",)], "SUBSTATIONID string")
    stations = outages.gazetteer_candidates(spark.createDataFrame(
        [(1, "Kelbro", "Victoria"), (2, "Ke", "Tasmania")], "feature_id long, name string, state string"))
    found = by_key(audits.match_recall(ids, stations), ["SUBSTATIONID"], "ExactStation", "BlockedStation", "SameStation", "SameScore")
    assert found == {"KELBRO": ("Kelbro", "Kelbro", True, True), "KE": ("Ke", None, False, False)}
