"""Outage job: raw outage report and station gazetteer to daily outages per region.

Steps: clean the report (data rows, parsed planned times, study period,
usable substation id), list the distinct substation ids, match every id to
the most similar gazetteer station of the five market states, attach the
station's region to every outage, spread each outage's planned minutes
equally over the calendar days it touches, then count outage-days and sum
minutes per (Date, RegionID).

Scale notes: one hub substation holds a large share of all rows, so nothing
here shuffles by substation.  The distinct-id step and the daily totals are
hash aggregates with map-side partial aggregation, and the mapping (one row
per distinct id) reaches the outage rows through a size-checked broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltgrid import feeds as fd
from voltgrid.functions import map_values, minutes_between, normalize_name, parse_report_ts
from voltgrid.operators.broadcast import checked_broadcast
from voltgrid.operators.fuzzy import best_match, blocked_best_match
from voltgrid.plans.output import RunOutput
from voltgrid.session import materialize
from voltgrid.sources.tables import read_table

KEPT_COLUMNS = [
    "OUTAGEID", "SUBSTATIONID", "EQUIPMENTTYPE", "EQUIPMENTID", "STARTTIME", "ENDTIME",
    "OUTAGESTATUSCODE", "SUBMITREASON", "REASON", "ISSECONDARY", "ELEMENTID",
]


def data_rows(detail: DataFrame) -> DataFrame:
    """Outage report data rows (record type ``D``) with planned times parsed.

    The times come out of a generator, so that they are parsed once per row;
    later filters on plain columns would parse them again for each comparison.
    """
    times = F.struct(parse_report_ts("STARTTIME").alias("_start"), parse_report_ts("ENDTIME").alias("_end"))
    return detail.filter(F.col("SETROWID") == "D").select("*", F.inline(F.array(times)))


def clean_outages(detail: DataFrame, start: str = fd.STUDY_START, end: str = fd.STUDY_END, more: tuple = ()) -> DataFrame:
    """Data rows starting within the period (``end`` at midnight) with a usable substation id.

    Ids keep their spaces; repeated rows are kept.  ``more`` names report
    columns to keep as text beside the usual ones.
    """
    rows = data_rows(detail)
    lo = F.lit(f"{start} 00:00:00").cast("timestamp_ntz")
    hi = F.lit(f"{end} 00:00:00").cast("timestamp_ntz")
    kept = rows.filter(
        F.col("_start").between(lo, hi)
        & F.col("SUBSTATIONID").isNotNull()
        & F.col("SUBSTATIONID").rlike(r"\S")
    )
    return kept.select(
        *[F.col({"STARTTIME": "_start", "ENDTIME": "_end"}.get(c, c)).alias(c) for c in (*KEPT_COLUMNS, *more)]
    )


def outage_time_rejects(detail: DataFrame) -> DataFrame:
    """Data rows whose times make them unusable, with the first reason that applies."""
    rows = data_rows(detail)
    reason = (
        F.when(F.col("_start").isNull(), F.lit("bad_start"))
        .when(F.col("_end").isNull(), F.lit("bad_end"))
        .when(F.to_date("_end") < F.to_date("_start"), F.lit("ends_before_start_date"))
    )
    return rows.select("OUTAGEID", "SUBSTATIONID", "STARTTIME", "ENDTIME", reason.alias("reason")).filter(
        F.col("reason").isNotNull()
    )


def substation_ids(clean: DataFrame) -> DataFrame:
    """Distinct substation ids, compared exactly (case and spaces matter)."""
    return clean.select("SUBSTATIONID").distinct()


def gazetteer_candidates(gazetteer: DataFrame) -> DataFrame:
    """Stations of the five market states, one per normalised name (smallest feature_id wins)."""
    in_market = gazetteer.filter(F.col("state").isin(*fd.STATE_REGION))
    keyed = in_market.withColumn("clean_name", normalize_name("name"))
    first = keyed.groupBy("clean_name").agg(
        F.min_by(F.struct("feature_id", "name", "state"), F.col("feature_id")).alias("s")
    )
    return first.select(
        "clean_name",
        F.col("s.feature_id").alias("feature_id"),
        F.col("s.name").alias("name"),
        F.col("s.state").alias("state"),
        map_values(F.col("s.state"), fd.STATE_REGION).alias("RegionID"),
    )


def substation_region_mapping(ids: DataFrame, candidates: DataFrame) -> DataFrame:
    """Each substation id with its most similar candidate station, state, region and score."""
    queries = ids.select("SUBSTATIONID", normalize_name("SUBSTATIONID").alias("_q"))
    # Spread the ids over the cluster: scoring cost grows with ids x candidates.
    n_parts = ids.sparkSession.sparkContext.defaultParallelism
    queries = queries.repartition(n_parts, "_q")
    matched = best_match(
        queries, "_q", candidates, cand_text="clean_name", cand_key="feature_id",
        cand_payload=["name", "state", "RegionID"], score_col="MatchScore",
    )
    return matched.select(
        "SUBSTATIONID",
        F.col("name").alias("Matched_Station_Name"),
        F.col("state").alias("State"),
        "RegionID",
        "MatchScore",
    )


def outages_with_region(clean: DataFrame, mapping: DataFrame) -> DataFrame:
    """Every cleaned outage row with its matched station name and region."""
    m = mapping.select("SUBSTATIONID", "Matched_Station_Name", "RegionID")
    joined = clean.join(checked_broadcast(m), "SUBSTATIONID", "left")
    cols = [c for c in KEPT_COLUMNS if c != "OUTAGEID"] + ["Matched_Station_Name", "RegionID"]
    return joined.select(*cols)


def outage_days(merged: DataFrame) -> DataFrame:
    """One row per calendar day an outage touches, its planned minutes split equally.

    Rows with a NULL time or an end on an earlier date than the start give
    nothing; a reversed interval within one day gives one negative row.
    """
    valid = merged.filter(
        F.col("STARTTIME").isNotNull() & F.col("ENDTIME").isNotNull()
        & (F.to_date("ENDTIME") >= F.to_date("STARTTIME"))
    )
    first = F.to_date("STARTTIME")
    last = F.to_date("ENDTIME")
    n_days = F.datediff(last, first) + 1
    return valid.select(
        F.explode(F.sequence(first, last)).alias("Date"),
        "SUBSTATIONID",
        "RegionID",
        (minutes_between("STARTTIME", "ENDTIME") / n_days).alias("DurationMinutes"),
    )


def daily_outages(days: DataFrame) -> DataFrame:
    """Outage-days (repeats counted) and total minutes per (Date, RegionID)."""
    return (
        days.filter(F.col("RegionID").isNotNull())
        .groupBy("Date", "RegionID")
        .agg(F.count(F.lit(1)).alias("OutageCount"), F.sum("DurationMinutes").alias("TotalDurationMinutes"))
    )


def regional_outage_frames(spark: SparkSession, data_dir: str) -> dict:
    """All intermediate tables of the outage job, built lazily."""
    detail = read_table(spark, data_dir, "outage_detail")
    gazetteer = read_table(spark, data_dir, "substation_gazetteer")
    clean = clean_outages(detail)
    ids = substation_ids(clean)
    cands = gazetteer_candidates(gazetteer)
    return {"clean": clean, "ids": ids, "candidates": cands}


def located_outages(detail: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Cleaned outages with the region of their best matching station; only the mapping is written."""
    clean = clean_outages(detail)
    ids = materialize(substation_ids(clean))
    mapping = materialize(substation_region_mapping(ids, gazetteer_candidates(gazetteer)))
    return outages_with_region(clean, mapping)


def daily_outages_lazy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily outage table without writing intermediate tables (used by the panel)."""
    detail, gazetteer = (read_table(spark, data_dir, name) for name in ("outage_detail", "substation_gazetteer"))
    return daily_outages(outage_days(located_outages(detail, gazetteer)))


# Query entry points: each takes the session and the folder of input tables.

def run_clean_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned outage table (written)."""
    out = RunOutput(spark, "clean_outages")
    return out.write(clean_outages(read_table(spark, data_dir, "outage_detail")), "clean_outages")


def run_outage_time_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine table of outage rows with unusable times (written)."""
    out = RunOutput(spark, "outage_time_rejects")
    return out.write(outage_time_rejects(read_table(spark, data_dir, "outage_detail")), "time_rejects")


def run_substation_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sorted distinct substation ids of the cleaned outages (written)."""
    out = RunOutput(spark, "substation_ids")
    clean = clean_outages(read_table(spark, data_dir, "outage_detail"))
    return out.write(substation_ids(clean).orderBy("SUBSTATIONID"), "substation_ids")


def run_gazetteer_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Candidate stations for region matching."""
    return gazetteer_candidates(read_table(spark, data_dir, "substation_gazetteer"))


def run_substation_region_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best gazetteer match, state and region of every substation id (written)."""
    out = RunOutput(spark, "substation_region_mapping")
    f = regional_outage_frames(spark, data_dir)
    return out.write(substation_region_mapping(f["ids"], f["candidates"]), "mapping")


def run_outages_with_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned outages with matched station and region (written)."""
    out = RunOutput(spark, "outages_with_region")
    f = regional_outage_frames(spark, data_dir)
    mapping = out.write(substation_region_mapping(f["ids"], f["candidates"]), "mapping")
    return out.write(outages_with_region(f["clean"], mapping), "outages_with_region")


def run_outage_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outages spread over the calendar days they touch."""
    out = RunOutput(spark, "outage_days")
    f = regional_outage_frames(spark, data_dir)
    mapping = out.write(substation_region_mapping(f["ids"], f["candidates"]), "mapping")
    return outage_days(outages_with_region(f["clean"], mapping))


def run_daily_outages_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outage-days and planned minutes per region and day."""
    return daily_outages_lazy(spark, data_dir)


def run_regional_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole outage job, writing every intermediate table; returns the daily table."""
    out = RunOutput(spark, "regional_outages")
    f = regional_outage_frames(spark, data_dir)
    clean = out.write(f["clean"], "clean_outages")
    ids = out.write(substation_ids(clean).orderBy("SUBSTATIONID"), "substation_ids")
    mapping = out.write(substation_region_mapping(ids, f["candidates"]), "mapping")
    merged = out.write(outages_with_region(clean, mapping), "outages_with_region")
    return out.write(daily_outages(outage_days(merged)).orderBy("Date", "RegionID"), "daily_outages")


def blocked_substation_mapping(ids: DataFrame, candidates: DataFrame, n: int = 3) -> DataFrame:
    """Substation ids matched only against candidates sharing a name trigram.

    For gazetteers too large to compare in full; ids sharing no trigram with
    any candidate get NULLs.
    """
    queries = ids.select("SUBSTATIONID", normalize_name("SUBSTATIONID").alias("_q"))
    matched = blocked_best_match(
        queries, "_q", candidates, cand_text="clean_name", cand_key="feature_id",
        cand_payload=["name", "state", "RegionID"], n=n, score_col="MatchScore",
    )
    return matched.select(
        "SUBSTATIONID", F.col("name").alias("Matched_Station_Name"), F.col("state").alias("State"),
        "RegionID", "MatchScore",
    )


def run_blocked_substation_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Region mapping by trigram-blocked matching (written)."""
    out = RunOutput(spark, "blocked_substation_match")
    f = regional_outage_frames(spark, data_dir)
    return out.write(blocked_substation_mapping(f["ids"], f["candidates"]), "mapping")
