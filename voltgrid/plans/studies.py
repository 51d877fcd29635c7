"""Studies of single outages: how long substations are out, how plans hold, what reasons say, what comes next."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from voltgrid.functions import minutes_between, parse_report_ts
from voltgrid.operators.broadcast import checked_broadcast
from voltgrid.plans import outages as ou
from voltgrid.plans import panel as pn
from voltgrid.plans.output import RunOutput
from voltgrid.session import materialize
from voltgrid.sources.tables import read_table

# Outage times are studied up to here.
TIME_END = "2025-01-01"
# First day that forecasts are tested on; the model learns from earlier ones.
TEST_START, TEST_END = "2024-01-01", "2024-12-31"
WORD = r"[\p{L}\p{M}\p{Nd}]+"


def unavailability(outages: DataFrame, time_end: str = TIME_END) -> DataFrame:
    """Time per substation and calendar month covered by at least one outage, and summed over all outages.

    Outages that don't end after they start cover no time.  Of outages that
    start at the same second of a month only the longest matters for the time
    covered, so a busy substation has a bounded number of rows per month.
    """
    seconds = lambda a, b: F.timestamp_diff("SECOND", a, b)
    end = F.least("ENDTIME", F.lit(time_end).cast("timestamp_ntz"))
    months = F.sequence(F.trunc("STARTTIME", "month"), F.trunc("end", "month"), F.expr("interval 1 month"))
    begin, after = F.col("Month").cast("timestamp_ntz"), F.add_months("Month", 1).cast("timestamp_ntz")
    # The filter on ENDTIME comes first, since least() skips NULLs.
    parts = (outages.filter("ENDTIME > STARTTIME").withColumn("end", end)
             .select("SUBSTATIONID", "RegionID", "STARTTIME", "end", F.explode(months).alias("Month"))
             .select("SUBSTATIONID", "RegionID", "Month", F.greatest("STARTTIME", begin).alias("start"), F.least("end", after).alias("end"))
             .filter("end > start"))
    longest = parts.groupBy("SUBSTATIONID", "RegionID", "Month", "start").agg(
        F.max("end").alias("end"), F.sum(seconds(F.col("start"), F.col("end"))).alias("summed"))
    earlier = Window.partitionBy("SUBSTATIONID", "RegionID", "Month").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    # greatest() skips the NULL of the first row.
    new = F.greatest(F.lit(0), seconds(F.greatest("start", "covered"), F.col("end")))
    return (longest.withColumn("covered", F.max("end").over(earlier)).groupBy("SUBSTATIONID", "Month", "RegionID")
            .agg((F.sum(new) / 60).alias("OutMinutes"), (F.sum("summed") / 60).alias("SummedMinutes"))
            .withColumn("UnavailableShare", F.col("OutMinutes") / (1440 * F.datediff(F.add_months("Month", 1), "Month"))))


def with_weather(outages: DataFrame, mapping: DataFrame, flags: DataFrame) -> DataFrame:
    """Outages with their substation's region and whether they were planned to start on a day of extreme weather.

    Outages without a row in ``flags`` (RegionID, Date, ExtremeWeather) are left out.
    """
    regions = checked_broadcast(mapping.select("SUBSTATIONID", "RegionID"))
    days = checked_broadcast(flags.select("RegionID", "Date", "ExtremeWeather"))
    return outages.join(regions, "SUBSTATIONID").withColumn("Date", F.to_date("STARTTIME")).join(days, ["RegionID", "Date"])


def plan_departures(outages: DataFrame) -> DataFrame:
    """How far actual times depart from planned ones, in minutes, per region and kind of weather."""
    return outages.groupBy("RegionID", "ExtremeWeather").agg(
        F.count("*").alias("OutageRows"), F.avg(minutes_between("STARTTIME", "ACTUAL_STARTTIME")).alias("MeanStartDelay"),
        F.avg(minutes_between("ENDTIME", "ACTUAL_ENDTIME")).alias("MeanOverrun"),
        F.avg((F.col("ACTUAL_ENDTIME") > F.col("ENDTIME")).cast("double")).alias("LateShare"))


def reason_words(outages: DataFrame) -> DataFrame:
    """How many reasons of outages on extreme-weather and other days hold each word, and how much more common it is on the former."""
    words = F.array_distinct(F.transform(F.regexp_extract_all("REASON", F.lit(WORD), F.lit(0)), F.lower))
    extreme = F.col("ExtremeWeather").cast("long")
    # The NULL word stands for all rows, so the report is read once.
    counts = materialize(outages.filter("REASON is not null")
                         .select(extreme.alias("extreme"), F.explode(F.array_append(words, F.lit(None).cast("string"))).alias("word"))
                         .groupBy("word").agg(F.sum("extreme").alias("ExtremeRows"), F.sum(1 - F.col("extreme")).alias("OtherRows")))
    rows = F.col("ExtremeRows") + F.col("OtherRows")
    everything = counts.filter("word is null")
    all_extreme, all_rows = everything.select("ExtremeRows").scalar(), everything.select(rows).scalar()
    return counts.filter("word is not null").withColumn("Lift", F.try_divide(F.col("ExtremeRows"), all_extreme) / (rows / all_rows))


def forecast_features(panel: DataFrame) -> tuple[DataFrame, list[str]]:
    """What is known before a day's outages: calendar, weather up to that day, outages, price and demand of earlier days."""
    day = F.datediff("Date", F.lit("1970-01-01"))
    known = panel.withColumn("OutageCount", F.coalesce("OutageCount", F.lit(0))).withColumn("day", day)
    before = lambda c, days: F.avg(c).over(Window.partitionBy("RegionID").orderBy("day").rangeBetween(-days, -1))
    season = 2 * 3.141592653589793 * F.dayofyear("Date") / 365.25
    features = {f"outages_{n}": before("OutageCount", n) for n in (1, 7, 28)} | {
        "price": before("RRP_x", 7), "demand": before("TOTALDEMAND", 7), "rain": F.col("Rainfall"), "rain_before": before("Rainfall", 3),
        "heat": F.col("MaxTemp"), "cold": F.col("MinTemp"), "weekend": F.dayofweek("Date").isin(1, 7).cast("double"),
        "season_sin": F.sin(season), "season_cos": F.cos(season)}
    filled = {name: F.coalesce(value.cast("double"), F.lit(0.0)) for name, value in features.items()}
    return known.select("Date", "RegionID", "OutageCount", *[value.alias(name) for name, value in filled.items()]), list(filled)


def forecast_model(features: list[str]) -> Pipeline:
    """A ridge regression of the outage count with a level of its own for each region."""
    return Pipeline(stages=[
        StringIndexer(inputCol="RegionID", outputCol="region", handleInvalid="keep"), OneHotEncoder(inputCol="region", outputCol="level"),
        VectorAssembler(inputCols=["level", *features], outputCol="features"),
        LinearRegression(labelCol="OutageCount", predictionCol="forecast", regParam=0.01)])


# Query entry points: each takes the session and the folder of input tables.

def substation_unavailability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole job from the raw outage report to the time per month that each substation has equipment out (written)."""
    outages = ou.located_outages(read_table(spark, data_dir, "outage_detail"), read_table(spark, data_dir, "substation_gazetteer"))
    return RunOutput(spark, "substation_unavailability").write(unavailability(outages), "unavailability")


def _outages_with_weather(spark: SparkSession, data_dir: str, more: tuple = ()) -> DataFrame:
    clean = ou.clean_outages(read_table(spark, data_dir, "outage_detail"), more=more)
    candidates = ou.gazetteer_candidates(read_table(spark, data_dir, "substation_gazetteer"))
    mapping = materialize(ou.substation_region_mapping(ou.substation_ids(clean), candidates))
    return with_weather(clean, mapping, materialize(pn.flagged_panel(spark, data_dir).select("RegionID", "Date", "ExtremeWeather")))


def planned_vs_actual_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far actual outage times depart from the planned ones, on extreme-weather and other days, per region."""
    actual = ("ACTUAL_STARTTIME", "ACTUAL_ENDTIME")
    outages = _outages_with_weather(spark, data_dir, actual).withColumns({c: parse_report_ts(c) for c in actual})
    return plan_departures(outages.dropna(subset=["ENDTIME", *actual]))


def reason_words_by_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words more common in the reasons of outages that start on extreme-weather days."""
    return reason_words(_outages_with_weather(spark, data_dir))


def outage_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecasts of each region's daily outage count in the test year, by a model of the years before (model and forecasts written)."""
    out = RunOutput(spark, "outage_forecast")
    rows, features = forecast_features(pn.study_panel(spark, data_dir))
    rows = materialize(rows)
    model = forecast_model(features).fit(rows.filter(F.col("Date") < TEST_START))
    model.write().save(out.table("model"))
    tested = model.transform(rows.filter(F.col("Date").between(TEST_START, TEST_END)))
    return out.write(tested.select("Date", "RegionID", F.col("OutageCount").alias("ActualCount"),
                                   F.greatest("forecast", F.lit(0.0)).alias("PredictedCount")), "forecasts")
