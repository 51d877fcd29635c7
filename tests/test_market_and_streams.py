"""Header binding on hand-built reports; incremental and streaming runs equal the batch jobs."""

from __future__ import annotations

import math
import os
import tempfile

from pyspark.sql import functions as F

from voltgrid import feeds as fd
from voltgrid.plans import market, outages
from voltgrid.sources.reports import bind_feed_lines, market_catalog, report_header_drift
from voltgrid.sources.tables import BACKLOG_BATCHES, read_table, read_table_stream
from voltgrid.streaming import incremental, streams

# Made-up report files for the test: the second file reorders and adds
# columns, the third has a line with more fields than its header.
REPORTS = {
    "PUBLIC_ARCHIVE#DISPATCHPRICE#FILE001#201801010000.CSV": [
        "C,BANNER,x",
        "I,DISPATCH,PRICE,5,SETTLEMENTDATE,REGIONID,RRP,ROP",
        'D,DISPATCH,PRICE,5,"2018/01/01 00:00:00",NSW1,10,11',
        'D,DISPATCH,PRICE,5,"2018/01/01 00:05:00",NSW1,20,\r',
        'C,"END OF REPORT",5',
    ],
    "PUBLIC_ARCHIVE#DISPATCHPRICE#FILE001#201802010000.csv": [
        "C,BANNER,x",
        "I,DISPATCH,PRICE,5,REGIONID,ROP,SETTLEMENTDATE,RRP,RAISE1SECRRP",
        'D,DISPATCH,PRICE,5,NSW1,5,"2018/01/01 12:00:00",30,1.5',
        'D,DISPATCH,PRICE,5,QLD1,6,"2018/02/01 00:00:00",abc',
    ],
    "PUBLIC_ARCHIVE#DISPATCHPRICE#FILE001#201803010000.CSV": [
        "C,BANNER,x",
        "I,DISPATCH,PRICE,5,SETTLEMENTDATE,REGIONID,RRP",
        'D,DISPATCH,PRICE,5,"2018/03/01 00:00:00",NSW1,99,extra',
    ],
}


def _lines(spark):
    rows = [(f, i + 1, s) for f, lines in REPORTS.items() for i, s in enumerate(lines)]
    return spark.createDataFrame(rows, "file_name string, line_no int, line string")


def test_lines_bind_by_header_name_and_bad_files_are_skipped(spark):
    lines = _lines(spark)
    catalog = market_catalog(lines)
    rows = bind_feed_lines(lines, catalog, fd.DISPATCH_PRICE).orderBy("SETTLEMENTDATE", "REGIONID").collect()
    got = [(r["SETTLEMENTDATE"].isoformat(), r["REGIONID"], r["RRP"], r["ROP"], r["RAISE1SECRRP"]) for r in rows]
    assert got == [
        ("2018-01-01T00:00:00", "NSW1", 10.0, 11.0, None),
        ("2018-01-01T00:05:00", "NSW1", 20.0, None, None),
        ("2018-01-01T12:00:00", "NSW1", 30.0, 5.0, 1.5),
        ("2018-02-01T00:00:00", "QLD1", None, 6.0, None),
    ]
    rejected = {r["file_name"]: (r["reason"], r["bad_line_no"]) for r in catalog.filter("reason IS NOT NULL").collect()}
    assert rejected == {"PUBLIC_ARCHIVE#DISPATCHPRICE#FILE001#201803010000.CSV": ("too_many_fields", 3)}
    drift = {r["file_name"]: r for r in report_header_drift(catalog, [fd.DISPATCH_PRICE]).collect()}
    second = drift["PUBLIC_ARCHIVE#DISPATCHPRICE#FILE001#201802010000.csv"]
    assert second["n_header_columns"] == 5
    assert "RAISE1SECRRP" not in second["missing_wanted"] and second["missing_wanted"][0] == "RAISE6SECRRP"


def _same_daily(a, b, keys, value):
    left = {tuple(r[k] for k in keys): r[value] for r in a.collect()}
    right = {tuple(r[k] for k in keys): r[value] for r in b.collect()}
    assert left.keys() == right.keys()
    for k, v in left.items():
        w = right[k]
        assert (v is None and w is None) or math.isclose(v, w, rel_tol=1e-9, abs_tol=1e-9)


def _daily(spark, lines):
    """The batch job over the given lines."""
    return market.feed_daily(lines, market_catalog(lines), fd.DISPATCH_PRICE)


def test_incremental_runs_equal_the_batch_job(spark, sf0001):
    got = incremental.incremental_daily_dispatch_price(spark, sf0001)
    every = read_table(spark, sf0001, "report_lines").union(read_table(spark, sf0001, "late_report_lines").select("file_name", "line_no", "line"))
    _same_daily(got, _daily(spark, every), ["DATE", "REGIONID"], "RRP")


def test_late_lines_and_stopped_runs(spark, monkeypatch):
    """Lines of three made-up files arrive in pieces; after each run the table equals the batch job's."""
    lines, state = _lines(spark), tempfile.mkdtemp(prefix="run-late-")
    first, second, third = sorted(REPORTS)
    arrived = lines.limit(0)

    def arrive(condition):
        nonlocal arrived
        piece = lines.filter(condition)
        arrived = arrived.union(piece)
        return piece

    def check(piece):
        _same_daily(incremental.refresh_daily_feed(spark, piece, fd.DISPATCH_PRICE, state), _daily(spark, arrived), ["DATE", "REGIONID"], "RRP")

    check(arrive(F.col("file_name").isin(first, third) & (F.col("line_no") < 4) & ~((F.col("file_name") == third) & (F.col("line_no") == 3))))
    piece = arrive((F.col("file_name") == first) & (F.col("line_no") == 4))
    # The run stops after it stored the lines, and once more before it makes the new table current.
    for name in ("parse_files", "catch_up_snapshot"):
        with monkeypatch.context() as stopped:
            stopped.setattr(incremental, name, lambda *a, **k: 1 / 0)
            try:
                incremental.refresh_daily_feed(spark, piece, fd.DISPATCH_PRICE, state)
            except ZeroDivisionError:
                pass
    check(piece)
    check(piece)
    # A readable file turns unreadable and loses its readings.
    long = spark.createDataFrame([(first, 9, "D,DISPATCH,PRICE,5,a,b,c,d,too long")], lines.schema)
    arrived = arrived.union(long)
    check(long)
    assert incremental.refresh_daily_feed(spark, long, fd.DISPATCH_PRICE, state).count() == 0
    check(arrive(F.col("file_name") == second))


def test_only_new_lines_are_parsed(spark, monkeypatch):
    """A made-up file arrives line by line, its header second to last; each line is parsed once its header is known."""
    name = sorted(REPORTS)[0]
    lines, parsed, bind = _lines(spark).filter(F.col("file_name") == name), [], incremental.bind_feed_lines

    def watched(some, *args, **kwargs):
        parsed.append(sorted(r["line_no"] for r in some.collect()))
        return bind(some, *args, **kwargs)

    monkeypatch.setattr(incremental, "bind_feed_lines", watched)
    state = tempfile.mkdtemp(prefix="run-new-lines-")
    for number in (3, 2, 4):
        got = incremental.refresh_daily_feed(spark, lines.filter(F.col("line_no") == number), fd.DISPATCH_PRICE, state)
    assert parsed == [[3], [2, 3], [2, 4]]
    _same_daily(got, _daily(spark, lines), ["DATE", "REGIONID"], "RRP")


def test_stream_over_shuffled_batches_equals_the_batch_job(spark, sf0001):
    work = tempfile.mkdtemp(prefix="run-stream-")
    data = os.path.join(work, "data")
    lines = read_table(spark, sf0001, "report_lines").withColumn("part", (F.rand(11) * 3).cast("int"))
    for p in range(3):
        lines.filter(F.col("part") == p).drop("part").write.parquet(os.path.join(data, "report_lines.parquet", f"p{p}"))
    # Flatten the three parts into one folder so each arrives as its own file.
    flat = os.path.join(work, "flat")
    os.makedirs(os.path.join(flat, "report_lines.parquet"))
    for p in range(3):
        part_dir = os.path.join(data, "report_lines.parquet", f"p{p}")
        for f in sorted(os.listdir(part_dir)):
            if f.endswith(".parquet"):
                os.link(os.path.join(part_dir, f), os.path.join(flat, "report_lines.parquet", f"{p}-{f}"))
    got = streams.stream_daily_feed(spark, flat, fd.DISPATCH_PRICE)
    _same_daily(got, market.daily_dispatch_price(spark, sf0001), ["DATE", "REGIONID"], "RRP")


def test_outage_stream_equals_the_batch_job(spark, sf0001):
    got = streams.stream_daily_outages(spark, sf0001)
    want = outages.run_daily_outages_by_region(spark, sf0001)
    _same_daily(got, want, ["Date", "RegionID"], "TotalDurationMinutes")
    _same_daily(got.withColumn("c", F.col("OutageCount").cast("double")),
                want.withColumn("c", F.col("OutageCount").cast("double")), ["Date", "RegionID"], "c")


def test_a_backlog_of_files_takes_few_batches(spark, tmp_path):
    spark.range(40).repartition(10).write.parquet(str(tmp_path / "readings.parquet"))
    sizes = []
    query = (read_table_stream(spark, str(tmp_path), "readings").writeStream.foreachBatch(lambda df, i: sizes.append(df.count()))
             .option("checkpointLocation", str(tmp_path / "checkpoint")).trigger(availableNow=True).start())
    query.awaitTermination()
    assert sum(sizes) == 40 and 1 < len(sizes) <= BACKLOG_BATCHES
