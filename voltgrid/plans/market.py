"""Market feed jobs: raw report lines to typed intervals and daily means.

Three feeds share one shape (dispatch price, regional demand and supply,
trading price): pick the feed's files, bind each line to its file's header,
type the wanted measures, then average every measure per calendar day and
region.  The daily average is a two-phase hash aggregate, so only one
partial row per (day, region, task) crosses the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltgrid import feeds as fd
from voltgrid.feeds import Feed
from voltgrid.operators.stats import box_stats
from voltgrid.plans.output import RunOutput
from voltgrid.session import materialize
from voltgrid.sources.reports import (
    bind_feed_lines,
    market_catalog,
    outage_status_codes,
    rejected_report_files,
    report_header_drift,
    route_report_files,
)
from voltgrid.sources.tables import read_table


def daily_means(intervals: DataFrame, feed: Feed) -> DataFrame:
    """Unweighted mean of each measure per (DATE, REGIONID); a 00:00 stamp counts for its own date."""
    agg = intervals.groupBy(F.to_date("SETTLEMENTDATE").alias("DATE"), "REGIONID").agg(
        *[F.avg(m).alias(m) for m in feed.measures]
    )
    return agg.select("DATE", "REGIONID", *feed.daily_measures)


def feed_daily(lines: DataFrame, catalog: DataFrame, feed: Feed) -> DataFrame:
    """Daily table of one feed from report lines and their file catalog, without writing."""
    return daily_means(bind_feed_lines(lines, catalog, feed), feed)


def _sorted_intervals(rows: DataFrame) -> DataFrame:
    return rows.drop("file_name").orderBy("REGIONID", "SETTLEMENTDATE")


def run_feed_intervals(spark: SparkSession, data_dir: str, feed: Feed, job: str) -> DataFrame:
    """Parse a feed, write a cleaned copy per accepted file, the merged interval
    table sorted by region and time, and the rejected files."""
    out = RunOutput(spark, job)
    lines = read_table(spark, data_dir, "report_lines")
    catalog = market_catalog(lines, (feed.dataset,))
    rows = bind_feed_lines(lines, catalog, feed, keep_file=True)
    copies = out.write(rows, "cleaned_files", partition_by=["file_name"])
    if not feed.strict:
        out.write(rejected_report_files(catalog).filter(F.col("feed") == feed.dataset), "rejected_files")
    return out.write(_sorted_intervals(copies), "intervals")


def run_feed_daily(spark: SparkSession, data_dir: str, feed: Feed, job: str) -> DataFrame:
    """Whole feed job: raw lines to the merged interval table and the daily table."""
    out = RunOutput(spark, job)
    lines = read_table(spark, data_dir, "report_lines")
    catalog = market_catalog(lines, (feed.dataset,))
    if not feed.strict:
        out.write(rejected_report_files(catalog).filter(F.col("feed") == feed.dataset), "rejected_files")
    intervals = out.write(_sorted_intervals(bind_feed_lines(lines, catalog, feed)), "intervals")
    return out.write(daily_means(intervals, feed).orderBy("DATE", "REGIONID"), "daily")


# Query entry points: each takes the session and the folder of input tables.

def dispatch_price_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every dispatch price report parsed into typed five-minute rows."""
    return run_feed_intervals(spark, data_dir, fd.DISPATCH_PRICE, "dispatch_price_intervals")


def region_summary_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every regional demand and supply report parsed into typed five-minute rows."""
    return run_feed_intervals(spark, data_dir, fd.REGION_SUMMARY, "region_summary_intervals")


def trading_price_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every trading price report parsed into typed trading-interval rows."""
    return run_feed_intervals(spark, data_dir, fd.TRADING_PRICE, "trading_price_intervals")


def daily_dispatch_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily mean of each dispatch price measure per region."""
    return run_feed_daily(spark, data_dir, fd.DISPATCH_PRICE, "daily_dispatch_price")


def daily_region_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily mean of each demand, supply and reserve measure per region."""
    return run_feed_daily(spark, data_dir, fd.REGION_SUMMARY, "daily_region_summary")


def daily_trading_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily mean of each trading price measure per region; an unreadable file fails the job."""
    return run_feed_daily(spark, data_dir, fd.TRADING_PRICE, "daily_trading_price")


def rejected_market_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Market report files the daily jobs skip, with reason and first bad line."""
    out = RunOutput(spark, "rejected_report_files")
    lines = read_table(spark, data_dir, "report_lines")
    return out.write(rejected_report_files(market_catalog(lines)), "rejected_files")


def header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per readable market file, the wanted measures its header lacks."""
    lines = read_table(spark, data_dir, "report_lines")
    return report_header_drift(market_catalog(lines), fd.FEEDS)


def interval_price_box(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box statistics of the five-minute dispatch price per region, over all intervals: daily means hide the spikes."""
    lines = read_table(spark, data_dir, "report_lines")
    rows = bind_feed_lines(lines, market_catalog(lines, (fd.DISPATCH_PRICE.dataset,)), fd.DISPATCH_PRICE)
    return box_stats(materialize(rows.select("REGIONID", "RRP")), ["REGIONID"], "RRP", large_groups=True)


def report_file_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw report file classified by dataset, month, role and extension."""
    return route_report_files(read_table(spark, data_dir, "report_lines"))


def status_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The outage status code report as a clean table of codes and descriptions."""
    out = RunOutput(spark, "outage_status_codes")
    return out.write(outage_status_codes(read_table(spark, data_dir, "report_lines")), "status_codes")


def missing_archives(spark: SparkSession, data_dir: str,
                     datasets: list | None = None,
                     first_month: str = fd.ARCHIVE_FIRST_MONTH,
                     last_month: str = fd.ARCHIVE_LAST_MONTH) -> DataFrame:
    """Monthly archives expected for the market datasets that have no report file yet."""
    datasets = datasets or fd.ARCHIVE_DATASETS
    files = read_table(spark, data_dir, "report_lines").select("file_name").distinct()
    from voltgrid.functions import is_csv_name, name_part

    present = files.filter(is_csv_name(F.col("file_name"))).select(
        name_part(F.col("file_name"), 1).alias("dataset"),
        F.regexp_extract("file_name", r"^[^#]*#[^#]*#[^#]*#(\d{6})", 1).alias("yyyymm"),
    ).filter(F.col("yyyymm") != "").distinct()
    grid = spark.range(1).select(
        F.explode(F.array(*[F.lit(d) for d in datasets])).alias("dataset"),
        F.sequence(F.to_date(F.lit(first_month)), F.to_date(F.lit(last_month)),
                   F.expr("INTERVAL 1 MONTH")).alias("months"),
    ).select("dataset", F.explode("months").alias("month"))
    grid = grid.withColumn("yyyymm", F.date_format("month", "yyyyMM"))
    missing = grid.join(present, ["dataset", "yyyymm"], "left_anti")
    infix = F.when(F.col("dataset").isin(*fd.ARCHIVE_D_INFIX), F.lit("_D_")).otherwise(F.lit("_"))
    return missing.select(
        "dataset",
        "month",
        F.concat(F.lit("PUBLIC_DVD_"), F.col("dataset"), infix, F.col("yyyymm"), F.lit("010000.zip")).alias("archive_name"),
    )
