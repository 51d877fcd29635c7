"""Incremental daily market tables: upsert only the days that new report lines touch.

Each run takes the lines that have arrived, whole files or late pieces of them:

1. lines not seen before are stored, bucketed by file;
2. only these lines are parsed, and added to the sum and count of every measure per
   (file, DATE, REGIONID).  A file is parsed from all its stored lines when its header
   comes after them; files without new lines are not read;
3. the (DATE, REGIONID) groups that these files have now or had before are
   recomputed from the latest sums of every file and replace exactly those rows
   of the daily table.  A file that a late line makes unreadable has no sums any
   more, so its earlier readings go.

A run stopped anywhere is finished by the next one: lines stored without a
commit behind them are still to be parsed, and commits without a version of the
table behind them are still to be applied.  A line counts once, however often it
arrives.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from voltgrid import feeds as fd
from voltgrid.feeds import Feed
from voltgrid.operators.broadcast import checked_broadcast
from voltgrid.session import checkpoint_dir, new_run_dir, materialize
from voltgrid.sources.reports import bind_feed_lines, feed_file_filter, file_catalog
from voltgrid.sources.tables import read_table
from voltgrid.streaming.state import BatchFolders

KEYS = ["DATE", "REGIONID"]
# Stored lines are bucketed by file, so a run reads only the buckets of the files it parses.
LINE_BUCKETS = 64
LINES = "file_name string, line_no int, line string, bucket int, batch string"


def partial_sums(rows: DataFrame, feed: Feed, source_col: str = "file_name") -> DataFrame:
    """Per (source, DATE, REGIONID): sum and count of each measure's non-NULL values."""
    aggs = []
    for i, m in enumerate(feed.measures):
        aggs += [F.sum(m).alias(f"s{i}"), F.count(m).alias(f"c{i}")]
    keyed = rows.withColumn("DATE", F.to_date("SETTLEMENTDATE"))
    return keyed.groupBy(source_col, *KEYS).agg(*aggs)


def means_from_partials(partials: DataFrame, feed: Feed) -> DataFrame:
    """Daily means from partial sums: the mean of all readings behind the partials."""
    agg = partials.groupBy(*KEYS).agg(*[
        F.try_divide(F.sum(f"s{i}"), F.sum(f"c{i}")).alias(m) for i, m in enumerate(feed.measures)
    ])
    return agg.select(*KEYS, *feed.daily_measures)


def daily_schema(feed: Feed) -> T.StructType:
    return T.StructType(
        [T.StructField("DATE", T.DateType()), T.StructField("REGIONID", T.StringType())]
        + [T.StructField(m, T.DoubleType()) for m in feed.daily_measures]
    )


def catch_up_snapshot(st: BatchFolders, feed: Feed) -> None:
    """Bring the table up to date for the groups touched by committed batches it does not cover."""
    committed = st.committed()
    snap_id, _ = st.latest_snapshot()
    covered = snap_id.split("~")[0] if snap_id else None
    pending = [b for b in committed if covered is None or b > covered]
    if not pending:
        return
    partials = st.committed_partials("file_name", "latest")
    # Every group that a source of these batches ever had is touched: a file
    # found bad later has no partial sums any more, but its older groups change.
    sources = st.read("commits", pending).select("file_name").distinct()
    ever = st.read("partials", [b for b in st.batches("partials") if b in set(committed)])
    touched = materialize(ever.join(sources, "file_name", "left_semi").select(*KEYS).distinct())
    recomputed = means_from_partials(partials.join(touched, KEYS, "left_semi"), feed)
    st.upsert(recomputed, touched, f"{pending[-1]}~{BatchFolders.new_batch_id()}")


def _bucket() -> Column:
    return F.pmod(F.xxhash64("file_name"), F.lit(LINE_BUCKETS)).cast("int")


def store_lines(st: BatchFolders, lines: DataFrame, batch: str) -> None:
    # Brought together by bucket, lines fill one file each instead of one per task.
    named = lines.select("file_name", "line_no", "line", _bucket().alias("bucket")).hint("rebalance", "bucket")
    st.write(named, "lines", batch, partition_by=["bucket"])


def _unparsed_lines(st: BatchFolders, files: DataFrame) -> DataFrame:
    """Each line of ``files`` that no sum holds yet, once, and the headers: all lines of a file that is not ``summed``."""
    buckets = [r["bucket"] for r in files.select("bucket").distinct().collect()]
    stored = (st.read("lines", st.batches("lines"), LINES).filter(F.col("bucket").isin(buckets))
              .join(checked_broadcast(files.select("file_name", "summed")), "file_name"))
    last = max(st.committed(), default="")
    parsed = F.col("summed") & (F.col("batch") <= last) & (F.col("line_no") != 2)
    lines = stored.filter(~parsed).dropDuplicates(["file_name", "line_no"])
    if last:
        lines = lines.join(stored.filter(parsed).select("file_name", "line_no"), ["file_name", "line_no"], "left_anti")
    return materialize(lines.select("file_name", "line_no", "line"))


def parse_files(st: BatchFolders, feed: Feed, files: DataFrame, batch: str, await_headers: bool = False) -> None:
    """Add the new lines of the named files to the files' sums and commit these.

    A file without sums, whose header may have come only now, is parsed from all
    its stored lines.  One that is found unreadable loses its sums.
    """
    summed = st.committed_partials("file_name", "latest")
    files = files.select("file_name").distinct().withColumns({"bucket": _bucket(), "summed": F.lit(False)})
    if summed is not None:
        known = summed.select("file_name", F.lit(True).alias("summed")).distinct()
        files = files.drop("summed").join(known, "file_name", "left").fillna(False, "summed")
    files = materialize(files)
    lines = _unparsed_lines(st, files)
    catalog = materialize(file_catalog(lines, feed_file_filter(feed.dataset)).withColumn("feed", F.lit(feed.dataset)))
    sums = partial_sums(bind_feed_lines(lines, catalog, feed, keep_file=True, await_headers=await_headers), feed)
    if summed is not None:
        readable = catalog.filter(F.col("reason").isNull()).select("file_name")
        sums = sums.unionByName(summed.drop("batch").join(readable, "file_name", "left_semi"))
        sums = sums.groupBy("file_name", *KEYS).agg(*(F.sum(c).alias(c) for c in sums.columns if c not in ("file_name", *KEYS)))
    st.write(sums, "partials", batch)
    st.write(files.select("file_name"), "commits", batch)


def refresh_daily_feed(spark: SparkSession, lines: DataFrame, feed: Feed, state_dir: str) -> DataFrame:
    """One incremental run over lines that have arrived, known ones included or not; returns the daily table."""
    checkpoint_dir(spark)
    st = BatchFolders(spark, state_dir)
    new = lines.filter(feed_file_filter(feed.dataset))
    stored = st.batches("lines")
    if stored:
        new = new.join(st.read("lines", stored, LINES).select("file_name", "line_no"), ["file_name", "line_no"], "left_anti")
    store_lines(st, new, BatchFolders.new_batch_id())
    # Batch ids grow with time, so whatever was stored after the last commit is not parsed yet.
    last = max(st.committed(), default="")
    gained = materialize(st.read("lines", [b for b in st.batches("lines") if b > last], LINES).select("file_name").distinct())
    if not gained.isEmpty():
        parse_files(st, feed, gained, BatchFolders.new_batch_id())
    catch_up_snapshot(st, feed)
    _, snap = st.latest_snapshot()
    return snap if snap is not None else spark.createDataFrame([], daily_schema(feed))


def _run(spark: SparkSession, data_dir: str, feed: Feed, job: str, state_dir: str | None) -> DataFrame:
    state_dir = state_dir or new_run_dir(spark, job)
    return refresh_daily_feed(spark, read_table(spark, data_dir, "report_lines"), feed, state_dir)


def incremental_daily_dispatch_price(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """The daily dispatch price table after the first load and a run for each later delivery.

    The state is fresh unless ``state_dir`` is given.
    """
    state_dir = state_dir or new_run_dir(spark, "incremental_daily_dispatch_price")
    table = refresh_daily_feed(spark, read_table(spark, data_dir, "report_lines"), fd.DISPATCH_PRICE, state_dir)
    late = read_table(spark, data_dir, "late_report_lines")
    for delivery in sorted(r[0] for r in late.select("delivery_no").distinct().collect()):
        table = refresh_daily_feed(spark, late.filter(F.col("delivery_no") == delivery), fd.DISPATCH_PRICE, state_dir)
    return table


def incremental_daily_region_summary(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Incremental run of the daily demand and supply table."""
    return _run(spark, data_dir, fd.REGION_SUMMARY, "incremental_daily_region_summary", state_dir)


def incremental_daily_trading_price(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Incremental run of the daily trading price table; an unreadable new file fails the run."""
    return _run(spark, data_dir, fd.TRADING_PRICE, "incremental_daily_trading_price", state_dir)
