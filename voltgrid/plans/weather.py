"""Weather job: daily minimum and maximum temperature and rainfall per study city.

Each study city has three daily files (minimum, maximum temperature and
rainfall) stored in long form.  The job keeps the study period, aligns the
three files per city by date (a date missing from any file is lost), fills
gaps linearly by row position and labels each city with its market region.
Alignment is one grouped aggregate per (city, date) instead of three joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltgrid import feeds as fd
from voltgrid.functions import date_from_parts, map_values
from voltgrid.operators.timeseries import interpolate_linear
from voltgrid.plans.output import RunOutput
from voltgrid.sources.tables import read_table

METRICS = {"mintemp": "MinTemp", "maxtemp": "MaxTemp", "rainfall": "Rainfall"}


def study_files(weather: DataFrame) -> DataFrame:
    """Rows of the study cities' metric files (name ``<city>_<metric>.csv``, any case)."""
    n = F.lower(F.col("file_name"))
    city = F.regexp_extract(n, r"^([a-z]+)_(mintemp|maxtemp|rainfall)\.csv$", 1)
    metric = F.regexp_extract(n, r"^([a-z]+)_(mintemp|maxtemp|rainfall)\.csv$", 2)
    return (
        weather.withColumns({"city": city, "metric": metric, "Date": date_from_parts("year", "month", "day")})
        .filter(F.col("city").isin(*fd.STUDY_CITIES))
    )


def in_period(col: str, start: str = fd.STUDY_START, end: str = fd.STUDY_END):
    return F.col(col).between(F.to_date(F.lit(start)), F.to_date(F.lit(end)))


def aligned_days(weather: DataFrame) -> DataFrame:
    """Per (city, Date) in the period: presence of each metric's row and its value."""
    rows = study_files(weather).filter(in_period("Date"))
    aggs = []
    for key, name in METRICS.items():
        is_metric = F.col("metric") == key
        aggs.append(F.max(is_metric).alias(f"has_{key}"))
        aggs.append(F.max(F.when(is_metric, F.col("value"))).alias(name))
    return rows.groupBy("city", "Date").agg(*aggs)


def regional_weather(weather: DataFrame) -> DataFrame:
    """Aligned, gap-filled daily weather per market region."""
    days = aligned_days(weather).filter(F.col("has_mintemp") & F.col("has_maxtemp") & F.col("has_rainfall"))
    # NaN readings count as missing, like NULL.
    days = days.withColumns({c: F.when(~F.isnan(c), F.col(c)) for c in METRICS.values()})
    filled = interpolate_linear(days, list(METRICS.values()), by=["city"], order="Date")
    return filled.select(
        "Date", "MinTemp", "MaxTemp", "Rainfall", map_values("city", fd.CITY_REGION).alias("RegionID"), "city"
    )


def weather_dropped_dates(weather: DataFrame) -> DataFrame:
    """Dates a city loses because some but not all of its three files hold them."""
    days = aligned_days(weather)
    present = [F.coalesce(F.col(f"has_{k}"), F.lit(False)) for k in METRICS]
    all_three = present[0] & present[1] & present[2]
    return days.filter(~all_three).select(
        "city", "Date",
        present[0].alias("has_min"), present[1].alias("has_max"), present[2].alias("has_rain"),
    )


def route_weather_files(weather: DataFrame) -> DataFrame:
    """Each weather file's city, region, metric, use, row and missing-value counts, date span."""
    n = F.lower(F.col("file_name"))
    city = None
    for c in fd.STUDY_CITIES:
        city = F.when(n.contains(c), F.lit(c)) if city is None else city.when(n.contains(c), F.lit(c))
    metric = (
        F.when(n.contains("mintemp"), F.lit("minTemp"))
        .when(n.contains("maxtemp"), F.lit("maxTemp"))
        .when(n.contains("rainfall"), F.lit("rainfall"))
    )
    per_file = weather.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("value").isNull()).alias("n_null_values"),
        F.min(date_from_parts("year", "month", "day")).alias("first_date"),
        F.max(date_from_parts("year", "month", "day")).alias("last_date"),
    )
    return per_file.select(
        "file_name",
        city.alias("city"),
        metric.alias("metric"),
        map_values(city, fd.CITY_REGION).alias("RegionID"),
        (city.isNotNull() & metric.isNotNull() & n.endswith(".csv")).alias("used"),
        "n_rows", "n_null_values", "first_date", "last_date",
    )


# Query entry points.

def run_regional_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole weather job: writes each city's merged table and the combined table."""
    out = RunOutput(spark, "regional_weather")
    per_city = out.write(regional_weather(read_table(spark, data_dir, "weather_daily")), "city_weather",
                         partition_by=["city"])
    return out.write(per_city.drop("city").orderBy("RegionID", "Date"), "regional_weather")


def run_weather_dropped_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dates lost per city because one of its files lacks them."""
    return weather_dropped_dates(read_table(spark, data_dir, "weather_daily"))


def run_route_weather_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weather files with their city, region, metric and counts."""
    return route_weather_files(read_table(spark, data_dir, "weather_daily"))
