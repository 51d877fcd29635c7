"""Raw inputs read from folders of plain files, in the form of the input tables.

Report and weather files are read as lines, so large files are split among
tasks.  Only the split at the start of a file sees its header; numbering the
lines lets every other split find it through the file catalog.  A line's number
is its place in its split plus the lines of the splits before it, of which only
the counts meet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from voltgrid.functions import csv_fields, to_double
from voltgrid.operators.broadcast import checked_broadcast
from voltgrid.session import materialize

CSV_NAMES = "*.{csv,CSV}"
CORRUPT_COLUMN = "corrupt_record"
# The columns of the network outage report, which has no usable header.
OUTAGE_COLUMNS = [
    "SETROWID", "DVD_NETWORK_OUTAGEDETAIL", "AEMO", "PUBLIC", "OUTAGEID", "SUBSTATIONID", "EQUIPMENTTYPE", "EQUIPMENTID",
    "STARTTIME", "ENDTIME", "SUBMITTEDDATE", "OUTAGESTATUSCODE", "SUBMITREASON", "RESUBMITOUTAGEID", "RECALLTIMEDAY",
    "RECALLTIMENIGHT", "LASTCHANGED", "REASON", "ISSECONDARY", "ACTUAL_STARTTIME", "ACTUAL_ENDTIME", "COMPANYREFCODE", "ELEMENTID",
]


def read_lines(spark: SparkSession, folder: str, names: str = CSV_NAMES) -> DataFrame:
    """Every line of the files in ``folder`` whose names match: ``file_name``, ``line_no`` from 1 and ``line``.

    Lines end at a newline; a carriage return before it stays.  The lines are
    stored once as Parquet, so later steps don't read the text again.  A folder
    without such files gives no rows.
    """
    text = spark.read.option("pathGlobFilter", names).option("lineSep", "\n").text(folder)
    # Names come URL-encoded, but with a plus sign as it is.
    name = F.url_decode(F.replace(F.col("_metadata.file_name"), F.lit("+"), F.lit("%2B")))
    stored = materialize(text.select(
        name.alias("file_name"), F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("place"), F.col("value").alias("line")), spark)
    earlier = Window.partitionBy("file_name").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    splits = stored.groupBy("file_name", "split").agg(F.min("place").alias("first"), F.count("*").alias("n")).select(
        "file_name", "split", (F.coalesce(F.sum("n").over(earlier), F.lit(0)) + 1 - F.col("first")).alias("shift"))
    return stored.join(checked_broadcast(splits), ["file_name", "split"]).select(
        "file_name", (F.col("place") + F.col("shift")).cast("int").alias("line_no"), "line")


def _csv(spark: SparkSession):
    """A reader for quoted fields with commas, line breaks and doubled quotes; one task reads a file as a stream."""
    return spark.read.option("multiLine", True).option("escape", '"').option("pathGlobFilter", CSV_NAMES)


def read_outage_report(spark: SparkSession, folder: str) -> DataFrame:
    """Network outage report files, their fields named by position.

    Banner, header and footer rows come along, told apart by SETROWID.  A row
    with another number of fields has its text in ``corrupt_record`` as well;
    fields that it lacks are NULL and surplus ones are lost.
    """
    schema = ", ".join(f"{c} string" for c in [*OUTAGE_COLUMNS, CORRUPT_COLUMN])
    return _csv(spark).schema(schema).option("columnNameOfCorruptRecord", CORRUPT_COLUMN).csv(folder)


def read_gazetteer(spark: SparkSession, folder: str) -> DataFrame:
    """Headered gazetteer files; columns keep their header names, feature_id is a number."""
    return _csv(spark).option("header", True).csv(folder).withColumn("feature_id", F.col("feature_id").try_cast("long"))


def read_weather_files(spark: SparkSession, folder: str) -> DataFrame:
    """Headered daily weather files: ``file_name``, ``year``, ``month``, ``day``, ``value_name`` and ``value``.

    The reading is in the first column whose name speaks of temperature or
    rainfall; files may order their columns differently.
    """
    lines = read_lines(spark, folder).withColumn("fields", csv_fields("line"))
    header = lines.filter("line_no = 1").select("file_name", F.transform("fields", lambda f: F.trim(f)).alias("header"))
    place = lambda pattern: F.array_position(F.transform("header", lambda f: F.lower(f).rlike(pattern)), True).cast("int")
    columns = header.select("file_name", "header", place("^year$").alias("at_year"), place("^month$").alias("at_month"),
                            place("^day$").alias("at_day"), place("temperature|rainfall").alias("at_value"))
    rows = lines.filter("line_no > 1").join(checked_broadcast(columns), "file_name")
    field = lambda name: F.when(F.col(name) > 0, F.try_element_at("fields", F.col(name)))
    return rows.select("file_name", *(field(f"at_{part}").try_cast("int").alias(part) for part in ("year", "month", "day")),
                       F.when(F.col("at_value") > 0, F.try_element_at("header", F.col("at_value"))).alias("value_name"),
                       to_double(field("at_value")).alias("value"))
