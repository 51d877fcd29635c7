"""The daily regional panel and everything the study derives from it.

The panel joins five daily tables on (Date, RegionID): regional weather,
daily outages and the three daily market feeds.  All five are small
(days x regions) whatever the raw volume, so the outer join is written as one
union followed by one grouped aggregate: a single shuffle instead of four
chained full outer joins.  Feeds sharing a measure name keep it apart with a
suffix: ``_x`` for dispatch price and ``_y`` for trading price.

The study-period panel is materialised once per session and input state
(``checkpoint`` into the session's checkpoint folder) and shared by every
analysis query, so the raw inputs are read once however many findings run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltgrid import feeds as fd
from voltgrid.functions import bucketize, month_key, occurred
from voltgrid.operators.timeseries import add_lags, rolling_std, streak_flag
from voltgrid.plans.market import feed_daily
from voltgrid.plans.outages import daily_outages, located_outages, outage_days
from voltgrid.plans.output import RunOutput
from voltgrid.plans.weather import regional_weather
from voltgrid.session import checkpoint_dir, materialize
from voltgrid.sources.files import read_gazetteer, read_lines, read_outage_report, read_weather_files
from voltgrid.sources.reports import market_catalog
from voltgrid.sources.tables import INPUT_TABLES, read_table
from voltgrid.session import table_path

KEYS = ["Date", "RegionID"]
WEATHER = ["MinTemp", "MaxTemp", "Rainfall"]
OUTAGE = ["OutageCount", "TotalDurationMinutes"]
RETURNED = KEYS + WEATHER + OUTAGE + [
    "RRP_x", "ROP_x", "PRE_AP_ENERGY_PRICE", "RRP_y", "ROP_y", "TOTALDEMAND", "AVAILABLEGENERATION",
]
FLAG_COLUMNS = ["Month", "RainfallBin", "OutageDay", "MonthYear", "HeatwaveFlag", "HeavyRainFlag", "ExtremeWeather"]
LAG_COLUMNS = {
    "Rainfall_Lag1": ("Rainfall", 1), "Rainfall_Lag2": ("Rainfall", 2), "Rainfall_Lag3": ("Rainfall", 3),
    "MaxTemp_Lag1": ("MaxTemp", 1), "MaxTemp_Lag2": ("MaxTemp", 2), "MaxTemp_Lag3": ("MaxTemp", 3),
    "Outage_Lag1": ("OutageCount", 1), "Outage_Lag2": ("OutageCount", 2),
}
# Rainfall bins in millimetres: left-closed, 250 mm and above has no bin.
RAIN_EDGES = [0, 5, 10, 20, 30, 50, 75, 100, 150, 250]
RAIN_LABELS = ["0-5", "5-10", "10-20", "20-30", "30-50", "50-75", "75-100", "100-150", "150+"]
HEAT_THRESHOLD = 35.0
HEAT_DAYS = 3
HEAVY_RAIN_Q = 0.9
HIGH_DURATION_Q = 0.75


def _suffix(df: DataFrame, cols: list, suffix: str) -> DataFrame:
    return df.withColumnsRenamed({c: f"{c}{suffix}" for c in cols})


def _keys(df: DataFrame) -> DataFrame:
    return df.withColumnsRenamed({"DATE": "Date", "REGIONID": "RegionID"})


def combine_daily(frames: list[DataFrame]) -> DataFrame:
    """Full outer join on (Date, RegionID) of tables with disjoint measure columns.

    Each input holds at most one row per key, so a union with every column
    and a per-key ``max`` (which skips NULL) equals the chained full outer
    join, in one shuffle.
    """
    cols = []
    for f in frames:
        cols += [c for c in f.columns if c not in KEYS]
    schema = {}
    for f in frames:
        for fld in f.schema.fields:
            schema.setdefault(fld.name, fld.dataType)
    aligned = [
        f.select(*KEYS, *[F.col(c) if c in f.columns else F.lit(None).cast(schema[c]).alias(c) for c in cols])
        for f in frames
    ]
    union = aligned[0]
    for f in aligned[1:]:
        union = union.unionByName(f)
    union = union.filter(F.col("Date").isNotNull() & F.col("RegionID").isNotNull())
    return union.groupBy(*KEYS).agg(*[F.max(c).alias(c) for c in cols])


def daily_inputs(spark: SparkSession, data_dir: str) -> dict:
    """The five daily tables of the panel, built lazily from the raw input tables."""
    return daily_tables(*(read_table(spark, data_dir, name) for name in INPUT_TABLES))


def daily_tables(lines: DataFrame, detail: DataFrame, weather: DataFrame, gazetteer: DataFrame) -> dict:
    """The five daily tables of the panel from report lines, outage report, weather readings and gazetteer."""
    catalog = market_catalog(lines)
    return {
        "weather": regional_weather(weather).drop("city"),
        "outages": daily_outages(outage_days(located_outages(detail, gazetteer))),
        "dispatch": feed_daily(lines, catalog, fd.DISPATCH_PRICE),
        "trading": feed_daily(lines, catalog, fd.TRADING_PRICE),
        "summary": feed_daily(lines, catalog, fd.REGION_SUMMARY),
    }


def build_panel(weather: DataFrame, outages: DataFrame, dispatch: DataFrame, trading: DataFrame,
                summary: DataFrame) -> DataFrame:
    """Unfiltered panel with all 85 measures."""
    dispatch = _suffix(_keys(dispatch), fd.PRICE_OVERLAP, "_x")
    trading = _suffix(_keys(trading), fd.PRICE_OVERLAP, "_y")
    return combine_daily([weather, outages, dispatch, trading, _keys(summary)])


def in_study(df: DataFrame, start: str = fd.STUDY_START, end: str = fd.STUDY_END) -> DataFrame:
    return df.filter(F.col("Date").between(F.to_date(F.lit(start)), F.to_date(F.lit(end))))


_PANELS: dict = {}


def _input_stamp(spark: SparkSession, data_dir: str) -> tuple:
    """Sizes and modification times of the input files, to notice changed inputs."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    stamp = []
    for name in INPUT_TABLES:
        path = jvm.org.apache.hadoop.fs.Path(table_path(data_dir, name))
        fs = path.getFileSystem(conf)
        if not fs.exists(path):
            stamp.append((name, None))
            continue
        for st in fs.listStatus(path) if fs.getFileStatus(path).isDirectory() else [fs.getFileStatus(path)]:
            stamp.append((st.getPath().getName(), st.getLen(), st.getModificationTime()))
    return tuple(sorted(stamp, key=str))


def _panel_key(spark: SparkSession, data_dir: str) -> tuple:
    return (spark.sparkContext.applicationId, data_dir, _input_stamp(spark, data_dir))


def study_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Study-period panel (all 85 measures), computed once per session and input state."""
    key = _panel_key(spark, data_dir)
    cached = _PANELS.get(key)
    if cached is None:
        checkpoint_dir(spark)
        cached = materialize(in_study(build_panel(**daily_inputs(spark, data_dir))))
        _PANELS[key] = cached
    return cached


def returned_columns(df: DataFrame) -> DataFrame:
    return df.select(*RETURNED)


def add_flags(panel: DataFrame) -> DataFrame:
    """Calendar fields, rainfall bin, outage day and heatwave / heavy-rain / extreme flags."""
    region = ["RegionID"]
    from pyspark.sql import Window

    p90 = F.percentile(F.col("Rainfall"), F.lit(HEAVY_RAIN_Q)).over(Window.partitionBy(*region))
    heat = streak_flag(F.col("MaxTemp") > F.lit(HEAT_THRESHOLD), region, "Date", HEAT_DAYS)
    flagged = panel.withColumns({
        "Month": F.month("Date"),
        "RainfallBin": bucketize("Rainfall", RAIN_EDGES, RAIN_LABELS),
        "OutageDay": occurred("OutageCount"),
        "MonthYear": month_key("Date"),
        "HeatwaveFlag": F.coalesce(heat, F.lit(False)),
        "HeavyRainFlag": F.coalesce(F.col("Rainfall") > p90, F.lit(False)),
    })
    return flagged.withColumn("ExtremeWeather", F.col("HeatwaveFlag") | F.col("HeavyRainFlag"))


def flagged_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Study-period panel with every measure and the flags."""
    return add_flags(study_panel(spark, data_dir))


def with_high_duration(panel: DataFrame) -> DataFrame:
    """The exact study-wide 0.75 quantile of daily outage minutes, and whether a day exceeds it."""
    p75 = panel.agg(F.percentile("TotalDurationMinutes", HIGH_DURATION_Q)).scalar()
    return panel.withColumn("duration_p75", p75).withColumn(
        "HighDurationDay", F.coalesce(F.col("TotalDurationMinutes") > F.col("duration_p75"), F.lit(False)))


def with_volatility(panel: DataFrame) -> DataFrame:
    return panel.withColumns({
        "RRP_x_volatility": rolling_std("RRP_x", ["RegionID"], "Date", 3, 2),
        "OutageOccurred": occurred("OutageCount"),
    })


def with_lags(panel: DataFrame) -> DataFrame:
    return add_lags(panel, LAG_COLUMNS, ["RegionID"], "Date")


def enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagged panel with lags, high-duration flag and price volatility."""
    return with_volatility(with_high_duration(with_lags(flagged_panel(spark, data_dir))))


# Query entry points.

def master_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole job from raw inputs to the daily regional panel.

    Writes the regional weather, daily outage and three daily market tables
    and the unfiltered panel with all 85 measures; returns the study-period
    rows of the headline columns.
    """
    key = _panel_key(spark, data_dir)
    panel = in_study(_written_panel(RunOutput(spark, "master_panel"), daily_inputs(spark, data_dir)))
    _PANELS[key] = panel
    return returned_columns(panel)


def _written_panel(out: RunOutput, daily: dict) -> DataFrame:
    """Write the five daily tables, then the unfiltered panel made of them."""
    return out.write(build_panel(**{name: out.write(table, name) for name, table in daily.items()}), "panel")


def panel_from_files(spark: SparkSession, reports: str, outages: str, weather: str, gazetteer: str) -> DataFrame:
    """``master_panel`` over four folders of plain files as they are downloaded.

    Files ending in ``.csv`` or ``.CSV`` are read, others ignored.
    """
    daily = daily_tables(read_lines(spark, reports), read_outage_report(spark, outages),
                         read_weather_files(spark, weather), read_gazetteer(spark, gazetteer))
    return returned_columns(in_study(_written_panel(RunOutput(spark, "panel_from_files"), daily)))


def flag_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Study-period panel with calendar fields, rainfall bins and extreme-weather flags."""
    out = RunOutput(spark, "flag_extremes")
    written = out.write(flagged_panel(spark, data_dir), "flagged_panel")
    return written.select(*RETURNED, *FLAG_COLUMNS)


def enriched_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagged panel with every analysis feature."""
    out = RunOutput(spark, "enriched_panel")
    written = out.write(enriched(spark, data_dir), "enriched_panel")
    return written.select(*RETURNED, *FLAG_COLUMNS, *LAG_COLUMNS, "HighDurationDay", "RRP_x_volatility",
                          "OutageOccurred")
