"""Audits of the study's inputs: what is dropped, reissued, filed twice or matched badly."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltgrid import feeds as fd
from voltgrid.functions import minutes_between, normalize_name, parse_report_ts
from voltgrid.operators.components import connected_components
from voltgrid.operators.fuzzy import best_match, blocked_best_match
from voltgrid.operators.stats import text_profile
from voltgrid.plans import outages as ou
from voltgrid.plans import panel as pn
from voltgrid.plans.output import RunOutput
from voltgrid.session import materialize
from voltgrid.sources.reports import bind_feed_lines, dropped_interval_lines, market_catalog, outage_status_codes
from voltgrid.sources.tables import read_table


def _all_report_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lines of the first load and of every later delivery."""
    columns = ["file_name", "line_no", "line"]
    return read_table(spark, data_dir, "report_lines").select(columns).unionByName(
        read_table(spark, data_dir, "late_report_lines").select(columns))


def status_summary(clean: DataFrame, codes: DataFrame) -> DataFrame:
    """Outage rows and planned minutes per status code as written, with the code's description.

    Minutes count where the outage can be spread over days: it has an end, on
    no earlier date than its start.
    """
    spreadable = F.to_date("ENDTIME") >= F.to_date("STARTTIME")
    per_code = clean.groupBy("OUTAGESTATUSCODE").agg(
        F.count("*").alias("OutageRows"),
        F.coalesce(F.sum(F.when(spreadable, minutes_between("STARTTIME", "ENDTIME"))), F.lit(0.0)).alias("TotalDurationMinutes"))
    described = codes.groupBy("OUTAGESTATUSCODE").agg(F.min("STATUS_DESCRIPTION").alias("STATUS_DESCRIPTION"))
    return per_code.join(described, "OUTAGESTATUSCODE", "left").select(
        "OUTAGESTATUSCODE", "STATUS_DESCRIPTION", "OutageRows", "TotalDurationMinutes")


def reissued_prices(readings: DataFrame) -> DataFrame:
    """Prices of one interval, region and intervention flag that were published with different values.

    ``readings`` has file_name, line_no and the texts INTERVENTION and
    LASTCHANGED beside the price.  The latest reading is the one changed last,
    then the one in the last file and line.
    """
    order = F.struct(parse_report_ts("LASTCHANGED"), "file_name", "line_no")
    flag = F.when(F.col("INTERVENTION") != "", F.col("INTERVENTION"))
    return (readings.filter("RRP is not null").withColumn("INTERVENTION", flag)
            .groupBy("SETTLEMENTDATE", "REGIONID", "INTERVENTION")
            .agg(F.count("*").alias("ReadingCount"), F.avg("RRP").alias("MeanRRP"), F.min_by("RRP", order).alias("FirstRRP"),
                 F.max_by("RRP", order).alias("LatestRRP"), (F.min("RRP") != F.max("RRP")).alias("differs"))
            .filter("differs").drop("differs"))


def resubmission_groups(detail: DataFrame) -> DataFrame:
    """Every outage with the group of outages it is linked to by resubmissions, in either direction.

    A group is named by its smallest outage id.  Ids that occur only as the
    target of a resubmission connect outages without being counted.
    """
    rows = detail.filter("SETROWID = 'D' and OUTAGEID is not null")
    links = rows.filter(F.col("RESUBMITOUTAGEID").rlike(r"\S")).select(
        F.col("OUTAGEID").alias("a"), F.col("RESUBMITOUTAGEID").alias("b")).filter("a != b").distinct()
    links = materialize(links)
    linked = connected_components(links).withColumnRenamed("node", "OUTAGEID")
    placed = materialize(rows.select("OUTAGEID").distinct().hint("merge").join(linked, "OUTAGEID", "left")
                         .withColumn("component", F.coalesce("component", "OUTAGEID")))
    groups = placed.groupBy("component").agg(F.min("OUTAGEID").alias("GroupID"), F.count("*").alias("GroupSize"))
    replaced = links.select(F.col("b").alias("OUTAGEID")).distinct().withColumn("Superseded", F.lit(True))
    return placed.hint("merge").join(groups, "component").hint("merge").join(replaced, "OUTAGEID", "left").select(
        "OUTAGEID", "GroupID", "GroupSize", F.coalesce("Superseded", F.lit(False)).alias("Superseded"))


def match_recall(ids: DataFrame, candidates: DataFrame) -> DataFrame:
    """Per substation id the exact and the trigram-blocked best station, and whether they agree."""
    queries = materialize(ids.select("SUBSTATIONID", normalize_name("SUBSTATIONID").alias("query")))
    stations = materialize(candidates.withColumn("station", F.col("feature_id")))
    found = [
        match(queries, "query", stations, cand_text="clean_name", cand_key="feature_id",
              cand_payload=["name", "station"], score_col="score").select(
            "SUBSTATIONID", *(F.col(c).alias(f"{kind}_{c}") for c in ("name", "station", "score")))
        for kind, match in (("exact", best_match), ("blocked", blocked_best_match))]
    return found[0].join(found[1], "SUBSTATIONID").select(
        "SUBSTATIONID", F.col("exact_name").alias("ExactStation"), F.col("exact_score").alias("ExactScore"),
        F.col("blocked_name").alias("BlockedStation"), F.col("blocked_score").alias("BlockedScore"),
        F.coalesce(F.expr("exact_station = blocked_station"), F.lit(False)).alias("SameStation"),
        F.coalesce(F.expr("exact_score = blocked_score"), F.lit(False)).alias("SameScore"))


# Query entry points: each takes the session and the folder of input tables.

def outage_status_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many outage rows and planned minutes each status code stands for."""
    codes = outage_status_codes(read_table(spark, data_dir, "report_lines"))
    return status_summary(ou.clean_outages(read_table(spark, data_dir, "outage_detail")), codes)


def rejected_interval_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine of the lines dropped inside accepted report files, and their number per file (written)."""
    out = RunOutput(spark, "rejected_interval_lines")
    lines = _all_report_lines(spark, data_dir)
    dropped = out.write(dropped_interval_lines(lines, market_catalog(lines)), "rejected_lines")
    out.write(dropped.groupBy("file_name", "reason").agg(F.count("*").alias("n_lines")), "rejected_line_counts")
    return dropped


def reissued_dispatch_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five-minute dispatch prices that were published more than once with different values."""
    lines = _all_report_lines(spark, data_dir)
    return reissued_prices(bind_feed_lines(lines, market_catalog(lines), fd.DISPATCH_PRICE, keep_file=True,
                                           keep_fields=("INTERVENTION", "LASTCHANGED")))


def resubmitted_outage_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outages linked through resubmissions, so that work filed several times can be counted once (written)."""
    out = RunOutput(spark, "resubmitted_outage_groups")
    return out.write(resubmission_groups(read_table(spark, data_dir, "outage_detail")), "groups")


def substation_match_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often the trigram-blocked station matcher finds the exact matcher's station."""
    frames = ou.regional_outage_frames(spark, data_dir)
    return match_recall(frames["ids"], frames["candidates"])


def text_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, distinct values and most frequent value of the text columns of the panel and the located outages."""
    frames = ou.regional_outage_frames(spark, data_dir)
    mapping = materialize(ou.substation_region_mapping(frames["ids"], frames["candidates"]))
    tables = {"master_panel": pn.returned_columns(pn.study_panel(spark, data_dir)),
              "outages_with_region": ou.outages_with_region(frames["clean"], mapping)}
    profiles = [text_profile(df).select(F.lit(name).alias("table_name"), "*") for name, df in tables.items()]
    return profiles[0].unionByName(profiles[1])
