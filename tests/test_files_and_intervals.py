"""Plain files read back in small splits, and outages under way counted by hand."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from voltgrid.plans.intervals import interval_panel
from voltgrid.sources import files
from voltgrid.sources.tables import read_table


@pytest.fixture
def small_splits(spark):
    """Files are cut every 40 bytes, so most lines lie in another split than their header."""
    names = {"spark.sql.files.maxPartitionBytes": "40", "spark.sql.files.openCostInBytes": "1"}
    before = {name: spark.conf.get(name) for name in names}
    for name, value in names.items():
        spark.conf.set(name, value)
    yield
    for name, value in before.items():
        spark.conf.set(name, value)


def test_lines_are_numbered_across_splits(spark, tmp_path, small_splits):
    text = {"A#B+C%20#1.CSV": [f"line {i}," + "x" * (i * 7 % 50) + "\r" * (i % 2) for i in range(40)], "b.csv": ["only"]}
    for name, lines in text.items():
        (tmp_path / name).write_bytes("\n".join(lines).encode())
    (tmp_path / "b.csv.part").write_text("unfinished\n")
    found = {}
    for row in files.read_lines(spark, str(tmp_path)).orderBy("line_no").collect():
        found.setdefault(row["file_name"], []).append((row["line_no"], row["line"]))
    assert found == {name: list(enumerate(lines, 1)) for name, lines in text.items()}


def test_weather_files_bind_by_their_own_header(spark, tmp_path, small_splits):
    # Made-up readings; the second file has its columns in another order.
    (tmp_path / "sydney_rainfall.csv").write_text('Year,Month,Day,"Rainfall amount (mm)",Quality\n2020,1,2,3.5,Y\n2020,1,3,,\n')
    (tmp_path / "sydney_maxTemp.csv").write_text("Product,Maximum temperature,Day,Month,Year\nX1,30.25,9,8,2021\n")
    rows = sorted(tuple(r) for r in files.read_weather_files(spark, str(tmp_path)).fillna(-1).collect())
    assert rows == [("sydney_maxTemp.csv", 2021, 8, 9, "Maximum temperature", 30.25),
                    ("sydney_rainfall.csv", 2020, 1, 2, "Rainfall amount (mm)", 3.5), ("sydney_rainfall.csv", 2020, 1, 3, "Rainfall amount (mm)", -1.0)]


def test_quoted_fields_with_line_breaks(spark, tmp_path):
    # A made-up outage report: a banner, a row with quotes, commas and a line break, and one that is too short.
    row = ["D"] + [f"f{i}" for i in range(1, 23)]
    row[17] = 'two\r\nlines, "quoted" '
    quoted = ",".join('"' + f.replace('"', '""') + '"' for f in row)
    (tmp_path / "report.CSV").write_bytes(f"C,banner\n{quoted}\nD,short\n".encode())
    found = files.read_outage_report(spark, str(tmp_path)).filter("SETROWID = 'D'").collect()
    whole = next(r for r in found if r["AEMO"] is not None)
    assert list(whole)[:23] == row and whole["corrupt_record"] is None
    assert [r["corrupt_record"] for r in found if r["AEMO"] is None] == ["D,short"]


def at(text):
    return dt.datetime.fromisoformat(f"2024-{text}")


def test_overlapping_outages_of_a_substation_count_once(spark):
    outages = spark.createDataFrame([
        ("A", "NSW1", at("01-31 23:00"), at("02-01 00:10")), ("A", "NSW1", at("01-31 23:50"), at("02-01 00:20")),
        ("A", "NSW1", at("02-01 00:20"), at("02-01 00:25")), ("B", "NSW1", at("02-01 00:05"), at("03-05 00:00")),
        ("B", "NSW1", at("02-01 00:05"), at("02-01 00:05")), ("B", "NSW1", at("02-01 00:05"), None), ("C", None, at("01-01 00:00"), at("12-01 00:00")),
        ("D", "VIC1", at("02-01 00:00"), at("02-01 00:05"))], "SUBSTATIONID string, RegionID string, STARTTIME timestamp_ntz, ENDTIME timestamp_ntz")
    prices = spark.createDataFrame([(at("02-01 00:00"), "NSW1", 10.0), (at("02-01 00:00"), "NSW1", 30.0), (at("02-01 00:20"), "NSW1", None),
                                    (at("03-04 12:00"), "NSW1", 5.0), (at("03-05 00:00"), "NSW1", 6.0)], "SETTLEMENTDATE timestamp_ntz, REGIONID string, RRP double")
    demand = spark.createDataFrame([(at("02-01 00:05"), "NSW1", 7.0), (at("02-01 00:05"), "VIC1", 8.0)], "SETTLEMENTDATE timestamp_ntz, REGIONID string, TOTALDEMAND double")
    found = {(r[1], r[0]): tuple(r[2:]) for r in interval_panel(prices, demand, outages).collect()}
    assert found == {
        ("NSW1", at("02-01 00:00")): (20.0, None, 2, 1),
        ("NSW1", at("02-01 00:05")): (None, 7.0, 3, 2),
        ("NSW1", at("02-01 00:20")): (None, None, 2, 2),  # one outage of A ends as the next begins
        ("NSW1", at("03-04 12:00")): (5.0, None, 1, 1),
        ("NSW1", at("03-05 00:00")): (6.0, None, 0, 0),
        ("VIC1", at("02-01 00:05")): (None, 8.0, 0, 0),
    }


def test_a_table_in_one_row_group_is_read_on_every_core(spark, tmp_path):
    spark.range(5000).coalesce(1).write.parquet(str(tmp_path / "numbers.parquet"))
    split = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(split)
    spark.conf.set(split, "2k")
    try:
        rows = read_table(spark, str(tmp_path), "numbers")
        assert rows.groupBy(F.spark_partition_id()).count().count() >= spark.sparkContext.defaultParallelism
        assert rows.distinct().count() == 5000
    finally:
        spark.conf.set(split, before)
