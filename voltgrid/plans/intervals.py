"""The regional panel at the market's own five-minute step.

Outages are swept, not spread: each one only says when it starts and when it
ends, and running sums over these events tell how many are under way.  Work and
storage therefore don't grow with how long outages last.  To count substations
once, the outages of each are merged first: it is out while the running sum of
its own events is above zero.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from voltgrid import feeds as fd
from voltgrid.operators.timeseries import running_total
from voltgrid.plans.outages import located_outages
from voltgrid.plans.output import RunOutput
from voltgrid.session import materialize
from voltgrid.sources.reports import bind_feed_lines, market_catalog
from voltgrid.sources.tables import read_table

KEYS = ["SETTLEMENTDATE", "REGIONID"]


def outage_changes(outages: DataFrame) -> DataFrame:
    """How the outages and the substations under way change, per region and moment: ``outages`` and ``substations``.

    An outage runs from its start up to, not including, its end.  One without
    an end, or that ends no later than it starts, is never under way.
    """
    real = outages.filter("RegionID is not null and ENDTIME > STARTTIME")
    ends = F.explode(F.array(*[F.struct(F.col(c).alias("at"), F.lit(n).alias("change")) for c, n in (("STARTTIME", 1), ("ENDTIME", -1))]))
    events = real.select(F.col("RegionID").alias("REGIONID"), "SUBSTATIONID", ends.alias("event"))
    # Starts and ends at one moment cancel out, so a busy substation has one row per moment at most.
    events = materialize(events.groupBy("REGIONID", "SUBSTATIONID", F.col("event.at").alias("SETTLEMENTDATE"))
                         .agg(F.sum("event.change").alias("outages")))
    own = running_total(events, ["REGIONID", "SUBSTATIONID"], "SETTLEMENTDATE", F.date_trunc("month", "SETTLEMENTDATE"), "outages", "under_way")
    is_out, was_out = F.col("under_way") > 0, F.col("under_way") - F.col("outages") > 0
    return own.groupBy(*KEYS).agg(F.sum("outages").alias("outages"), F.sum(is_out.cast("int") - was_out.cast("int")).alias("substations"))


def interval_panel(prices: DataFrame, demand: DataFrame, outages: DataFrame) -> DataFrame:
    """Mean price and demand and the outages under way, per region and interval found in ``prices`` or ``demand``."""
    columns = {"RRP": "double", "TOTALDEMAND": "double", "outages": "long", "substations": "long"}
    fill = lambda df: df.select(*KEYS, *(F.col(c) if c in df.columns else F.lit(None).cast(kind).alias(c) for c, kind in columns.items()),
                                F.lit("outages" not in df.columns).alias("interval"))
    rows = fill(prices).union(fill(demand)).union(fill(outage_changes(outages)))
    moments = materialize(rows.groupBy(*KEYS).agg(
        F.avg("RRP").alias("RRP"), F.avg("TOTALDEMAND").alias("TOTALDEMAND"), F.coalesce(F.sum("outages"), F.lit(0)).alias("outages"),
        F.coalesce(F.sum("substations"), F.lit(0)).alias("substations"), F.max("interval").alias("interval")))
    month = F.date_trunc("month", "SETTLEMENTDATE")
    counted = running_total(moments, ["REGIONID"], "SETTLEMENTDATE", month, "outages", "OutageCount")
    counted = running_total(counted, ["REGIONID"], "SETTLEMENTDATE", month, "substations", "SubstationCount")
    return counted.filter("interval").select(*KEYS, "RRP", "TOTALDEMAND", "OutageCount", "SubstationCount")


def interval_gaps(readings: DataFrame, minutes: int = 5) -> DataFrame:
    """Stretches of more than ``minutes`` without a reading, per feed and REGIONID.

    A region has one distinct reading per interval at most, so a series stays
    small however often its lines are repeated.
    """
    series = Window.partitionBy("feed", "REGIONID").orderBy("SETTLEMENTDATE")
    steps = F.timestamp_diff("SECOND", "LastBefore", "FirstAfter") / (60 * minutes)
    return (readings.filter("SETTLEMENTDATE is not null").select("feed", "REGIONID", "SETTLEMENTDATE").distinct()
            .select("feed", "REGIONID", F.lag("SETTLEMENTDATE").over(series).alias("LastBefore"), F.col("SETTLEMENTDATE").alias("FirstAfter"))
            .filter(steps > 1).withColumn("MissingIntervals", F.ceil(steps) - 1))


def event_study(prices: DataFrame, demand: DataFrame, outages: DataFrame, hours: int = 48) -> DataFrame:
    """Mean price and demand per region in each hour from ``hours`` before to ``hours`` after the start of outages.

    Outages of a region that start together are one event.  Every interval is
    paired with every event whose window holds it, without making the pairs:
    intervals at the same minute of their hours split time into the same whole
    hours, so events are counted per such hour and the counts weigh the readings.
    Both sides meet by stretches of 2 * ``hours`` hours.
    """
    fill = lambda df: df.select(*KEYS, *[(F.col(c) if c in df.columns else F.lit(None).cast("double")).alias(c) for c in ("RRP", "TOTALDEMAND")])
    clock = lambda c: F.timestamp_diff("SECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), F.col(c))
    intervals = materialize(fill(prices).union(fill(demand)).groupBy(*KEYS).agg(F.avg("RRP").alias("RRP"), F.avg("TOTALDEMAND").alias("TOTALDEMAND"))
                            .select(F.col("REGIONID").alias("RegionID"), F.pmod(clock("SETTLEMENTDATE"), F.lit(3600)).alias("second"),
                                    F.floor(clock("SETTLEMENTDATE") / 3600).alias("hour"), "RRP", "TOTALDEMAND"))
    # At most 3600 values, and 12 where all readings keep to the five-minute grid.
    seconds = intervals.agg(F.collect_set("second")).scalar()
    starts = outages.filter("RegionID is not null and STARTTIME is not null").select("RegionID", clock("STARTTIME").alias("start")).distinct()
    events = (starts.select("RegionID", "start", F.explode(seconds).alias("second"))
              .groupBy("RegionID", "second", F.ceil((F.col("start") - F.col("second")) / 3600).alias("hour")).agg(F.count("*").alias("events")))
    stretch = lambda hour: F.floor(hour / (2 * hours))
    near = F.array_distinct(F.array(stretch(F.col("hour") - hours), stretch(F.col("hour") + hours - 1)))
    events = events.select("RegionID", "second", F.col("hour").alias("start"), "events", F.explode(near).alias("stretch"))
    offset = F.col("hour") - F.col("start")
    # Merged, as both sides grow with the reports: neither is sent whole to every task.
    pairs = (intervals.withColumn("stretch", stretch(F.col("hour"))).hint("merge").join(events, ["RegionID", "second", "stretch"])
             .filter(offset.between(-hours, hours - 1)).withColumn("HourOffset", offset.cast("int")))
    mean = lambda c: F.try_divide(F.sum(F.col(c) * F.col("events")), F.sum(F.when(F.col(c).isNotNull(), F.col("events")))).alias(f"Mean{c}")
    return pairs.groupBy("RegionID", "HourOffset").agg(F.sum("events").alias("PairCount"), mean("RRP"), mean("TOTALDEMAND"))


def _price_and_demand(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    lines = read_table(spark, data_dir, "report_lines")
    price, summary = replace(fd.DISPATCH_PRICE, measures=["RRP"]), replace(fd.REGION_SUMMARY, measures=["TOTALDEMAND"])
    catalog = market_catalog(lines, (price.dataset, summary.dataset))
    return bind_feed_lines(lines, catalog, price), bind_feed_lines(lines, catalog, summary)


def _outages(spark: SparkSession, data_dir: str) -> DataFrame:
    return located_outages(read_table(spark, data_dir, "outage_detail"), read_table(spark, data_dir, "substation_gazetteer"))


# Query entry points: each takes the session and the folder of input tables.

def run_interval_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole job from the raw tables to the five-minute regional panel (written)."""
    panel = interval_panel(*_price_and_demand(spark, data_dir), _outages(spark, data_dir))
    return RunOutput(spark, "interval_panel").write(panel, "interval_panel")


def run_interval_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five-minute intervals missing from the price and demand feeds, which make daily means rest on part of a day."""
    feeds = zip((fd.DISPATCH_PRICE, fd.REGION_SUMMARY), _price_and_demand(spark, data_dir))
    prices, demand = (rows.select(F.lit(feed.dataset).alias("feed"), "REGIONID", "SETTLEMENTDATE") for feed, rows in feeds)
    return interval_gaps(prices.union(demand))


def run_outage_event_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole job from raw reports to the mean price and demand in each hour around the start of outages (written)."""
    study = event_study(*_price_and_demand(spark, data_dir), _outages(spark, data_dir))
    return RunOutput(spark, "outage_event_study").write(study, "event_study")
