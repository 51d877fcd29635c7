"""Structured Streaming forms of the daily jobs.

Report lines (or outage rows) are read with ``readStream``; each micro-batch
goes through ``foreachBatch`` into the committed batch folders of
:mod:`voltgrid.streaming.state`, so a restarted stream (same checkpoint and
state folder) neither loses nor double-counts a batch.

Market feeds: lines of one file may arrive in any order and across batches,
and a file can turn out to be unreadable only when its last bad line shows
up.  Each batch therefore stores its lines (bucketed by file), parses them, and
writes the per-file sums of all lines so far; lines that came before their file's
header are parsed with it.  A file always counts through its latest sums, so a
file found bad later stops contributing.  The daily table is then recomputed for the
(DATE, REGIONID) groups those files touch.

Outages: each batch cleans its rows, matches only substation ids not seen
before, spreads outages over days and adds per-day partial counts; the daily
table sums the committed partials of the touched groups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltgrid import feeds as fd
from voltgrid.feeds import Feed
from voltgrid.plans import outages as ou
from voltgrid.session import checkpoint_dir, new_run_dir, materialize
from voltgrid.sources.reports import feed_file_filter
from voltgrid.sources.tables import read_table, read_table_stream
from voltgrid.streaming.incremental import catch_up_snapshot, daily_schema, parse_files, store_lines
from voltgrid.streaming.state import BatchFolders


def _already_done(st: BatchFolders, batch_id: int) -> bool:
    prefix = f"{batch_id:012d}-"
    return any(b.startswith(prefix) for b in st.committed())


def _attempt(batch_id: int) -> str:
    return f"{batch_id:012d}-{BatchFolders.new_batch_id()}"


def feed_batch(spark: SparkSession, st: BatchFolders, feed: Feed, batch: DataFrame, batch_id: int) -> None:
    """Fold one micro-batch of report lines into the feed's state."""
    if _already_done(st, batch_id):
        catch_up_snapshot(st, feed)
        return
    attempt = _attempt(batch_id)
    store_lines(st, batch, attempt)
    parse_files(st, feed, batch, attempt, await_headers=True)
    catch_up_snapshot(st, feed)


def stream_daily_feed(spark: SparkSession, data_dir: str, feed: Feed, state_dir: str | None = None,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the feed's stream over every report line available now; return the daily table."""
    checkpoint_dir(spark)
    root = state_dir or new_run_dir(spark, f"stream_daily_{feed.name}")
    st = BatchFolders(spark, root)
    source = read_table_stream(spark, data_dir, "report_lines", max_files_per_trigger).filter(
        feed_file_filter(feed.dataset)
    )
    query = (
        source.writeStream.foreachBatch(lambda df, i: feed_batch(spark, st, feed, df, i))
        .option("checkpointLocation", f"{root}/stream-checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    catch_up_snapshot(st, feed)
    _, snap = st.latest_snapshot()
    return snap if snap is not None else spark.createDataFrame([], daily_schema(feed))


def stream_daily_dispatch_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily dispatch price means maintained from report lines read as a stream."""
    return stream_daily_feed(spark, data_dir, fd.DISPATCH_PRICE)


def stream_daily_region_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily demand and supply means maintained from report lines read as a stream."""
    return stream_daily_feed(spark, data_dir, fd.REGION_SUMMARY)


def stream_daily_trading_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily trading price means maintained from report lines read as a stream."""
    return stream_daily_feed(spark, data_dir, fd.TRADING_PRICE)


OUTAGE_KEYS = ["Date", "RegionID"]


def outage_batch(spark: SparkSession, st: BatchFolders, candidates: DataFrame, batch: DataFrame,
                 batch_id: int) -> None:
    """Fold one micro-batch of outage report rows into the daily outage state."""
    if _already_done(st, batch_id):
        _catch_up_outages(spark, st)
        return
    attempt = _attempt(batch_id)
    clean = materialize(ou.clean_outages(batch))
    ids = ou.substation_ids(clean)
    known = st.read("mapping", st.batches("mapping"))
    new_ids = ids if known is None else ids.join(known.select("SUBSTATIONID"), "SUBSTATIONID", "left_anti")
    new_ids = materialize(new_ids)
    if known is None or new_ids.count() > 0:
        st.write(ou.substation_region_mapping(new_ids, candidates), "mapping", attempt)
    mapping = st.read("mapping", st.batches("mapping")).dropDuplicates(["SUBSTATIONID"])
    days = ou.outage_days(ou.outages_with_region(clean, mapping))
    partial = (
        days.filter(F.col("RegionID").isNotNull())
        .groupBy(*OUTAGE_KEYS)
        .agg(F.count(F.lit(1)).alias("n"), F.sum("DurationMinutes").alias("minutes"))
        .withColumn("stream_batch", F.lit(batch_id))
    )
    st.write(partial, "partials", attempt)
    st.write(spark.range(1).select(F.lit(batch_id).alias("stream_batch")), "commits", attempt)
    _catch_up_outages(spark, st)


def _catch_up_outages(spark: SparkSession, st: BatchFolders) -> None:
    committed = st.committed()
    snap_id, _ = st.latest_snapshot()
    covered = snap_id.split("~")[0] if snap_id else None
    pending = [b for b in committed if covered is None or b > covered]
    if not pending:
        return
    partials = st.committed_partials("stream_batch")
    touched = st.read("partials", [b for b in st.batches("partials") if b in set(pending)]).select(*OUTAGE_KEYS).distinct()
    recomputed = (
        partials.join(touched, OUTAGE_KEYS, "left_semi")
        .groupBy(*OUTAGE_KEYS)
        .agg(F.sum("n").alias("OutageCount"), F.sum("minutes").alias("TotalDurationMinutes"))
    )
    st.upsert(recomputed, touched, f"{pending[-1]}~{BatchFolders.new_batch_id()}")


def stream_daily_outages(spark: SparkSession, data_dir: str, state_dir: str | None = None,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Daily outage counts and minutes maintained from the outage report read as a stream."""
    checkpoint_dir(spark)
    root = state_dir or new_run_dir(spark, "stream_daily_outages")
    st = BatchFolders(spark, root)
    candidates = materialize(ou.gazetteer_candidates(read_table(spark, data_dir, "substation_gazetteer")))
    source = read_table_stream(spark, data_dir, "outage_detail", max_files_per_trigger)
    query = (
        source.writeStream.foreachBatch(lambda df, i: outage_batch(spark, st, candidates, df, i))
        .option("checkpointLocation", f"{root}/stream-checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    _catch_up_outages(spark, st)
    _, snap = st.latest_snapshot()
    if snap is None:
        return spark.createDataFrame([], "Date date, RegionID string, OutageCount bigint, TotalDurationMinutes double")
    return snap.select("Date", "RegionID", "OutageCount", "TotalDurationMinutes")
