"""Analysis queries over the study-period panel: profiles, pivots, trends,
correlations, bins, box statistics, tests, lags and volatility.

Every query starts from the shared, materialised study panel, so each is one
small aggregate or window over days x regions rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltgrid import feeds as fd
from voltgrid.functions import bin_order, season
from voltgrid.operators.stats import box_stats, corr_matrix, missingness, profile, welch_ttest
from voltgrid.plans import panel as pn
from voltgrid.plans.output import RunOutput

CORR_VARS = ["MinTemp", "MaxTemp", "Rainfall", "OutageCount", "TotalDurationMinutes"]
LAG_CORR_VARS = [
    "Rainfall_Lag1", "Rainfall_Lag2", "Rainfall_Lag3", "MaxTemp_Lag1", "MaxTemp_Lag2", "MaxTemp_Lag3",
    "OutageCount", "TotalDurationMinutes",
]
# Relative accuracy of the approximate quantiles (rank error about 1/accuracy).
APPROX_ACCURACY = 10_000


def _returned(spark, data_dir) -> DataFrame:
    return pn.returned_columns(pn.study_panel(spark, data_dir))


def panel_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary statistics of every numeric column of the study-period panel."""
    cols = [c for c in pn.RETURNED if c not in pn.KEYS]
    return profile(_returned(spark, data_dir), cols)


def panel_missingness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values per panel column and calendar year."""
    return missingness(_returned(spark, data_dir), pn.RETURNED, F.year("Date"), "year")


def _pivot(spark, data_dir, measure: str, kind: str) -> DataFrame:
    per_key = _returned(spark, data_dir).groupBy("Date", "RegionID").agg(
        F.coalesce(F.sum(measure), F.lit(0).cast(kind)).alias("_v")
    )
    wide = per_key.groupBy("Date").pivot("RegionID", fd.REGIONS).agg(F.max("_v"))
    return wide.select("Date", *[F.col(r).cast(kind).alias(r) for r in fd.REGIONS])


def daily_outage_count_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Date by region matrix of daily outage counts."""
    return _pivot(spark, data_dir, "OutageCount", "bigint")


def daily_outage_minutes_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Date by region matrix of daily planned outage minutes."""
    return _pivot(spark, data_dir, "TotalDurationMinutes", "double")


def weather_outage_corr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairwise correlations among weather and outage measures, regions pooled."""
    return corr_matrix(_returned(spark, data_dir), CORR_VARS)


def seasonal_weather_outage_corr(spark: SparkSession, data_dir: str) -> DataFrame:
    """The weather and outage correlations for summer and for winter days."""
    df = _returned(spark, data_dir).withColumn("season", season("Date")).filter(F.col("season").isNotNull())
    return corr_matrix(df, CORR_VARS, by=["season"])


def regional_weather_outage_corr(spark: SparkSession, data_dir: str) -> DataFrame:
    """The weather and outage correlations within each region."""
    return corr_matrix(_returned(spark, data_dir), CORR_VARS, by=["RegionID"])


def rainfall_outage_scatter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days per region at each observed (rainfall, outage count)."""
    df = _returned(spark, data_dir).filter(F.col("Rainfall").isNotNull() & F.col("OutageCount").isNotNull())
    return df.groupBy("RegionID", "Rainfall", "OutageCount").agg(F.count(F.lit(1)).alias("n_days"))


def rainfall_bin_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean daily outage count per rainfall bin, empty bins kept."""
    flagged = pn.flagged_panel(spark, data_dir).filter(F.col("RainfallBin").isNotNull())
    per_bin = flagged.groupBy("RainfallBin").agg(
        F.avg("OutageCount").alias("mean_outage_count"), F.count("OutageCount").alias("n_days")
    )
    bins = spark.range(1).select(F.explode(F.array(*[F.lit(b) for b in pn.RAIN_LABELS])).alias("RainfallBin"))
    bins = bins.withColumn("bin_order", bin_order("RainfallBin", pn.RAIN_LABELS))
    joined = bins.join(per_bin, "RainfallBin", "left")
    return joined.select(
        "bin_order", "RainfallBin", "mean_outage_count",
        F.coalesce(F.col("n_days"), F.lit(0)).cast("bigint").alias("n_days"),
    )


def price_box_by_outage_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box statistics of daily dispatch price on outage days against other days."""
    return box_stats(pn.flagged_panel(spark, data_dir), ["OutageDay"], "RRP_x")


def demand_box_by_outage_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box statistics of daily total demand on outage days against other days."""
    return box_stats(pn.flagged_panel(spark, data_dir), ["OutageDay"], "TOTALDEMAND")


def outage_box_by_extreme_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box statistics of outage count and minutes on extreme-weather days against others."""
    flagged = pn.flagged_panel(spark, data_dir)
    long = flagged.select(
        "ExtremeWeather",
        F.inline(F.array(
            F.struct(F.lit("OutageCount").alias("measure"), F.col("OutageCount").cast("double").alias("value")),
            F.struct(F.lit("TotalDurationMinutes").alias("measure"), F.col("TotalDurationMinutes").alias("value")),
        )),
    )
    return box_stats(long, ["measure", "ExtremeWeather"], "value")


def price_box_by_high_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box statistics of daily dispatch price on high-duration outage days against others."""
    df = pn.with_high_duration(pn.flagged_panel(spark, data_dir))
    return box_stats(df, ["HighDurationDay"], "RRP_x")


def volatility_box_by_outage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box statistics of three-day price volatility on days with and without outages."""
    df = pn.with_volatility(pn.study_panel(spark, data_dir))
    return box_stats(df, ["OutageOccurred"], "RRP_x_volatility")


def monthly_outage_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly total outage count per region (NULL counting as 0)."""
    df = _returned(spark, data_dir).withColumn("MonthYear", F.date_format("Date", "yyyy-MM"))
    return df.groupBy("MonthYear", "RegionID").agg(
        F.coalesce(F.sum("OutageCount"), F.lit(0).cast("bigint")).alias("OutageCount")
    )


def monthly_price_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly mean of daily dispatch price per region."""
    df = _returned(spark, data_dir).withColumn("MonthYear", F.date_format("Date", "yyyy-MM"))
    return df.groupBy("MonthYear", "RegionID").agg(F.avg("RRP_x").alias("mean_RRP_x"))


def monthly_demand_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly mean of daily total demand per region."""
    df = _returned(spark, data_dir).withColumn("MonthYear", F.date_format("Date", "yyyy-MM"))
    return df.groupBy("MonthYear", "RegionID").agg(F.avg("TOTALDEMAND").alias("mean_TOTALDEMAND"))


def regional_rainfall_p90(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each region's exact 0.9 quantile of daily rainfall (the heavy-rain threshold)."""
    return _returned(spark, data_dir).groupBy("RegionID").agg(
        F.percentile("Rainfall", pn.HEAVY_RAIN_Q).alias("rainfall_p90"), F.count("Rainfall").alias("n")
    )


def approx_regional_rainfall_p90(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each region's approximate 0.9 rainfall quantile, for inputs too large for exact ones."""
    return _returned(spark, data_dir).groupBy("RegionID").agg(
        F.percentile_approx("Rainfall", pn.HEAVY_RAIN_Q, APPROX_ACCURACY).alias("rainfall_p90"),
        F.count("Rainfall").alias("n"),
    )


def approx_duration_p75(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate study-wide 0.75 quantile of daily outage minutes."""
    return _returned(spark, data_dir).agg(
        F.percentile_approx("TotalDurationMinutes", pn.HIGH_DURATION_Q, APPROX_ACCURACY).alias("duration_p75"),
        F.count("TotalDurationMinutes").alias("n"),
    )


def high_duration_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days whose outage minutes exceed the study-wide 0.75 quantile."""
    df = pn.with_high_duration(_returned(spark, data_dir))
    return df.select("Date", "RegionID", "TotalDurationMinutes", "duration_p75", "HighDurationDay")


def extreme_weather_ttest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Welch t-test of outage count and minutes, non-extreme minus extreme weather days."""
    return welch_ttest(pn.flagged_panel(spark, data_dir), "ExtremeWeather", ["OutageCount", "TotalDurationMinutes"])


def weather_outage_lags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Earlier days' rainfall, maximum temperature and outage count beside each day."""
    return pn.with_lags(_returned(spark, data_dir)).select("Date", "RegionID", *pn.LAG_COLUMNS)


def lagged_weather_outage_corr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlations of the previous days' rainfall and heat with today's outages."""
    return corr_matrix(pn.with_lags(_returned(spark, data_dir)), LAG_CORR_VARS)


def outage_price_lag_corr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per region, correlation of the outage count one and two days earlier with today's price."""
    from voltgrid.operators.stats import pearson

    df = pn.with_lags(_returned(spark, data_dir))
    c1, n1 = pearson(F.col("Outage_Lag1"), F.col("RRP_x"))
    c2, n2 = pearson(F.col("Outage_Lag2"), F.col("RRP_x"))
    agg = df.groupBy("RegionID").agg(c1.alias("c1"), n1.alias("n1"), c2.alias("c2"), n2.alias("n2"))
    return agg.select(
        "RegionID",
        F.inline(F.array(
            F.struct(F.lit(1).alias("lag"), F.col("c1").alias("corr"), F.col("n1").alias("n_pairs")),
            F.struct(F.lit(2).alias("lag"), F.col("c2").alias("corr"), F.col("n2").alias("n_pairs")),
        )),
    )


def price_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three-day rolling volatility of daily dispatch price and whether an outage occurred."""
    return pn.with_volatility(_returned(spark, data_dir)).select("Date", "RegionID", "RRP_x_volatility", "OutageOccurred")


def demand_by_outage_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean, spread and count of daily total demand on outage days against others."""
    return pn.flagged_panel(spark, data_dir).groupBy("OutageDay").agg(
        F.avg("TOTALDEMAND").alias("mean_demand"),
        F.stddev_samp("TOTALDEMAND").alias("std_demand"),
        F.count("TOTALDEMAND").alias("n"),
    )


FINDINGS = {
    "panel_profile": panel_profile,
    "panel_missingness": panel_missingness,
    "daily_outage_count_pivot": daily_outage_count_pivot,
    "daily_outage_minutes_pivot": daily_outage_minutes_pivot,
    "weather_outage_corr": weather_outage_corr,
    "seasonal_weather_outage_corr": seasonal_weather_outage_corr,
    "regional_weather_outage_corr": regional_weather_outage_corr,
    "rainfall_outage_scatter": rainfall_outage_scatter,
    "rainfall_bin_outages": rainfall_bin_outages,
    "price_box_by_outage_day": price_box_by_outage_day,
    "monthly_outage_trend": monthly_outage_trend,
    "monthly_price_trend": monthly_price_trend,
    "monthly_demand_trend": monthly_demand_trend,
    "regional_rainfall_p90": regional_rainfall_p90,
    "outage_box_by_extreme_weather": outage_box_by_extreme_weather,
    "extreme_weather_ttest": extreme_weather_ttest,
    "lagged_weather_outage_corr": lagged_weather_outage_corr,
    "outage_price_lag_corr": outage_price_lag_corr,
    "high_duration_days": high_duration_days,
    "price_box_by_high_duration": price_box_by_high_duration,
    "price_volatility": price_volatility,
    "volatility_box_by_outage": volatility_box_by_outage,
    "demand_by_outage_day": demand_by_outage_day,
    "demand_box_by_outage_day": demand_box_by_outage_day,
}


def panel_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole analysis job: writes every finding of the study and returns one row per
    finding with its table name and row count, counted from the written tables."""
    out = RunOutput(spark, "panel_findings")
    summary = None
    for name, fn in FINDINGS.items():
        written = out.write(fn(spark, data_dir), name)
        row = written.agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit(name).alias("finding"), "n_rows")
        summary = row if summary is None else summary.unionByName(row)
    return summary
