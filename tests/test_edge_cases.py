"""Odd report lines, late rejects, damaged archives and block-wise matching, on small hand-made inputs."""

from __future__ import annotations

import io
import math
import zipfile

import pytest
from pyspark.sql import functions as F

from voltgrid import feeds as fd
from voltgrid.functions.columns import csv_field_count, csv_fields, to_double, to_doubles
from voltgrid.operators.fuzzy import best_match
from voltgrid.operators.stats import t_two_sided_p
from voltgrid.plans.outages import clean_outages, outage_days
from voltgrid.sources.archives import read_zipped_reports
from voltgrid.sources.files import OUTAGE_COLUMNS
from voltgrid.sources.reports import bind_feed_lines, market_catalog
from voltgrid.streaming.incremental import refresh_daily_feed
from voltgrid.streaming.incremental_panel import row_changes
from voltgrid.streaming.state import BatchFolders
from voltgrid.streaming.streams import feed_batch

HEADER = "I,DISPATCH,PRICE,1,SETTLEMENTDATE,REGIONID,INTERVENTION,RRP"


def report(spark, name, *rows, header=HEADER):
    """A made-up report file as lines: banner, header, data."""
    lines = ["C,made up", header, *rows]
    return spark.createDataFrame([(name, i, s) for i, s in enumerate(lines, 1) if s is not None],
                                 "file_name string, line_no int, line string")


def price(day, rrp):
    return f'D,DISPATCH,PRICE,1,"2020/01/{day:02d} 12:00:00",NSW1,0,{rrp}'


def test_a_quoted_field_may_be_of_any_length(spark, tmp_path):
    long = "x" * 200_000
    (tmp_path / "long.txt").write_text(f'a,"{long},""y""",3\n')
    fields = spark.read.text(str(tmp_path / "long.txt")).select(csv_fields("value").alias("f")).first()["f"]
    assert fields == ["a", f'{long},"y"', "3"]


def test_numbers_and_carriage_returns(spark):
    df = spark.createDataFrame([("1d",), ("2F",), ("3.5",), ("",), ("1e3",)], "v string")
    assert [r[0] for r in df.select(to_double("v")).collect()] == [None, None, 3.5, None, 1000.0]
    two = spark.createDataFrame([("a,b\r\r",)], "line string").select(csv_fields("line").alias("f")).first()["f"]
    assert two == ["a", "b\r"]


def test_a_file_found_bad_later_stops_counting(spark, tmp_path):
    st = BatchFolders(spark, str(tmp_path / "state"))
    name = "PUBLIC_ARCHIVE#DISPATCHPRICE#FILE001#202001010000.CSV"
    other = "PUBLIC_ARCHIVE#DISPATCHPRICE#FILE001#202002010000.CSV"
    feed_batch(spark, st, fd.DISPATCH_PRICE, report(spark, name, price(1, 10)).union(report(spark, other, price(2, 7))), 0)
    late = spark.createDataFrame([(name, 4, price(1, 20) + ",1,2,3")], "file_name string, line_no int, line string")
    feed_batch(spark, st, fd.DISPATCH_PRICE, late, 1)
    _, snapshot = st.latest_snapshot()
    assert [(r["DATE"].day, r["RRP"]) for r in snapshot.collect()] == [(2, 7.0)]


def test_a_replayed_batch_finishes_the_snapshot(spark, tmp_path, monkeypatch):
    from voltgrid.streaming import streams

    st = BatchFolders(spark, str(tmp_path / "state"))
    batch = report(spark, "PUBLIC_ARCHIVE#DISPATCHPRICE#FILE001#202001010000.CSV", price(1, 10))
    with monkeypatch.context() as stopped:
        stopped.setattr(streams, "catch_up_snapshot", lambda *a, **k: None)
        feed_batch(spark, st, fd.DISPATCH_PRICE, batch, 0)
    assert st.latest_snapshot() == (None, None)
    feed_batch(spark, st, fd.DISPATCH_PRICE, batch, 0)
    assert st.latest_snapshot()[1].first()["RRP"] == 10.0


def test_a_trading_file_without_header_fails_the_run(spark, tmp_path):
    lines = report(spark, "PUBLIC_ARCHIVE#TRADINGPRICE#FILE001#202001010000.CSV", price(1, 10), header=None)
    with pytest.raises(ValueError, match="no_header"):
        refresh_daily_feed(spark, lines, fd.TRADING_PRICE, str(tmp_path / "state"))


def test_a_value_that_moves_to_another_column_is_a_change(spark):
    schema = "Date int, RegionID string, a double, b double"
    old = spark.createDataFrame([(1, "x", 10.0, None), (2, "x", None, None)], schema)
    new = spark.createDataFrame([(1, "x", None, 10.0), (2, "x", None, None)], schema)
    assert [tuple(r) for r in row_changes(old, new, ["a", "b"]).collect()] == [(1, "x", "update", None, 10.0)]


def test_a_damaged_member_rejects_its_archive_alone(spark, tmp_path):
    """The archives are made up; one has its compressed bytes overwritten."""
    def archive(text):
        raw = io.BytesIO()
        with zipfile.ZipFile(raw, "w", zipfile.ZIP_DEFLATED) as z:
            z.writestr("a.CSV", "first\nsecond\n")
            z.writestr("b.CSV", text)
        return raw.getvalue()

    good = archive("third\n")
    bad = bytearray(archive("".join(chr(65 + i * i % 50) for i in range(3000))))
    middle = bad.index(b"b.CSV") + 40
    bad[middle:middle + 200] = b"\xff" * 200
    (tmp_path / "good.zip").write_bytes(good)
    (tmp_path / "bad.zip").write_bytes(bytes(bad))
    lines, rejects = read_zipped_reports(spark, str(tmp_path))
    assert sorted(r["line"] for r in lines.collect()) == ["first", "second", "third"]
    assert [r["archive"] for r in rejects.collect()] == ["bad.zip"]


def test_matches_do_not_depend_on_block_sizes(spark):
    ids = spark.createDataFrame([("kelbro",), ("tarangow",), ("",), (None,)], "id string")
    stations = spark.createDataFrame([(i, n) for i, n in enumerate(["tarango", "kelbro", "mtkelbro", "kelbro", "x", "tarangown"])], "k long, n string")
    match = lambda **sizes: sorted((str(r["id"]), r["n"], r["score"]) for r in best_match(ids, "id", stations, "n", "k", ["k", "n"], **sizes)
                                   .filter("id = 'kelbro' and k = 1 or id != 'kelbro' or id is null").collect())
    whole = match()
    assert ("kelbro", "kelbro", 100) in whole and len(whole) == 4
    assert match(id_block=1, candidate_block=1) == match(id_block=2, candidate_block=3) == whole


def test_student_t_tail():
    assert math.isclose(t_two_sided_p(1.0, 1.0), 0.5, rel_tol=1e-12)
    assert math.isclose(t_two_sided_p(2.0, 2.0), 1 - 2 / math.sqrt(6), rel_tol=1e-12)
    assert math.isclose(t_two_sided_p(1.959963984540054, 1e7), 0.05, rel_tol=1e-5)


def test_quoted_fields_split_alike_whether_or_not_they_hold_commas(spark):
    lines = ['D,"2018/01/01 00:05:00",1,', '"a",b\r', 'D,"x,y",1', 'D,"say ""no""",1', 'ab"c,d"e', '""', '', '"open,1', '"a"b,c', ',"",']
    want = [["D", "2018/01/01 00:05:00", "1", ""], ["a", "b"], ["D", "x,y", "1"], ["D", 'say "no"', "1"], ['ab"c', 'd"e'], [""], [""],
            ['"open', "1"], ['"a"b', "c"], ["", "", ""]]
    df = spark.createDataFrame([(i, line) for i, line in enumerate(lines)], "i int, line string").orderBy("i")
    rows = df.select(csv_fields("line").alias("fields"), csv_field_count("line").alias("n")).collect()
    assert [row["fields"] for row in rows] == want
    assert [row["n"] for row in rows] == [len(fields) for fields in want]


def test_numbers_of_an_array_read_like_single_ones(spark):
    texts = ["1.5", "2d", "3F ", "NaN", " nan", "", "x", None, "-Infinity", "1e3", " 7 "]
    df = spark.createDataFrame([(texts,)], "texts array<string>")
    single = [row[0] for row in df.select(F.explode("texts").alias("t")).select(to_double("t")).collect()]
    assert df.select(to_doubles("texts")).first()[0] == single


def test_outage_times_are_parsed_once_a_row(spark):
    report = spark.createDataFrame([("D",) * 23], ", ".join(f"{c} string" for c in OUTAGE_COLUMNS))
    days = outage_days(clean_outages(report).withColumn("RegionID", F.lit("NSW1")))
    plan = days._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count(r"(\d{4})") == 2


def test_measures_of_a_report_line_are_read_in_one_step(spark):
    lines = spark.createDataFrame([("P#DISPATCHPRICE#F#201801.CSV", 2, "I,A,B,1,SETTLEMENTDATE,REGIONID,RRP")], "file_name string, line_no int, line string")
    rows = bind_feed_lines(lines, market_catalog(lines), fd.DISPATCH_PRICE)
    assert rows._jdf.queryExecution().optimizedPlan().toString().count("as double") <= 1
