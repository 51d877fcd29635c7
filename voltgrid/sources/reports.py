"""Market report files stored as lines: routing, header binding and rejects.

A report file is a ``C`` banner (line 1), an ``I`` header (line 2) naming the
columns after four envelope fields, ``D`` data lines and a ``C`` footer.  Files
of one feed add and reorder columns over the years, so every line is bound to
its own file's header by name, never by position.

Only two passes read the line table.  The first counts fields per line and
reduces them to a small catalog with one row per file; the second binds data
lines to their header through a broadcast of that catalog, so the large line
table is never shuffled by file (one file may hold a large share of all lines).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltgrid.feeds import Feed
from voltgrid.functions import (
    archive_month,
    csv_field_count,
    csv_fields,
    is_csv_name,
    name_part,
    parse_report_ts,
    to_doubles,
)
from voltgrid.operators.broadcast import checked_broadcast
from voltgrid.session import materialize

MARKET_DATASETS = ("DISPATCHPRICE", "DISPATCHREGIONSUM", "TRADINGPRICE")
ENVELOPE_FIELDS = 4


def _normalized_name(name: Column) -> Column:
    return F.replace(F.upper(name), F.lit("#"), F.lit("_"))


def file_role(name: Column) -> Column:
    """What a report file holds: outage_status, outage_detail, market or other."""
    norm = _normalized_name(name)
    return (
        F.when(norm.contains("NETWORK_OUTAGESTATUSCODE"), F.lit("outage_status"))
        .when(norm.contains("NETWORK_OUTAGEDETAIL"), F.lit("outage_detail"))
        .when(name_part(name, 1).isin(*MARKET_DATASETS), F.lit("market"))
        .otherwise(F.lit("other"))
    )


def route_report_files(lines: DataFrame) -> DataFrame:
    """One row per report file: dataset, archive month, extension check, role and line count."""
    per_file = lines.groupBy("file_name").agg(F.count(F.lit(1)).alias("line_count"))
    name = F.col("file_name")
    return per_file.select(
        "file_name",
        name_part(name, 1).alias("dataset"),
        archive_month(name).alias("archive_month"),
        is_csv_name(name).alias("is_csv"),
        file_role(name).alias("role"),
        "line_count",
    )


def feed_file_filter(dataset: str) -> Column:
    """Files a feed reads: a ``.csv``/``.CSV`` name containing ``#<dataset>#``."""
    name = F.col("file_name")
    return name.contains(f"#{dataset}#") & is_csv_name(name)


def file_catalog(lines: DataFrame, file_filter: Column) -> DataFrame:
    """One row per selected file with its header and the first too-long line.

    Columns: file_name, header (array of names, envelope included),
    n_header_fields, bad_line_no (smallest line after the header with more
    fields than the header, NULL if none) and reason ('no_header',
    'too_many_fields' or NULL for a readable file).
    """
    selected = lines.filter(file_filter)
    # Distinct field counts per file stay few, so this reduces the line table
    # map-side to a handful of rows per file before anything is shuffled.
    counts = (
        selected.groupBy("file_name", csv_field_count("line").alias("n_fields"))
        .agg(F.min(F.when(F.col("line_no") > 2, F.col("line_no"))).alias("first_line"))
        .groupBy("file_name")
        .agg(F.collect_list(F.struct("n_fields", "first_line")).alias("counts"))
    )
    header_lines = selected.filter("line_no = 2").groupBy("file_name").agg(F.max("line").alias("header_line"))
    too_long = F.filter("counts", lambda c: c["n_fields"] > F.col("n_header_fields"))
    return (
        counts.join(header_lines, "file_name", "left")
        .withColumn("header", F.when(F.col("header_line").isNotNull(), csv_fields("header_line")))
        .withColumn("n_header_fields", F.when(F.col("header").isNotNull(), F.size("header")).cast("int"))
        .withColumn("bad_line_no", F.array_min(F.transform(too_long, lambda c: c["first_line"])))
        .withColumn(
            "reason",
            F.when(F.col("header").isNull(), F.lit("no_header"))
            .when(F.col("bad_line_no").isNotNull(), F.lit("too_many_fields")),
        )
        .select("file_name", "header", "n_header_fields", F.col("bad_line_no").cast("int"), "reason")
    )


def market_catalog(lines: DataFrame, datasets: tuple = MARKET_DATASETS) -> DataFrame:
    """File catalog of the named market feeds, materialised once (it is small)."""
    filt = None
    for ds in datasets:
        f = feed_file_filter(ds)
        filt = f if filt is None else (filt | f)
    cat = file_catalog(lines, filt).withColumn("feed", name_part(F.col("file_name"), 1))
    return materialize(cat)


def rejected_report_files(catalog: DataFrame) -> DataFrame:
    """Market report files the daily jobs cannot read, with reason and first bad line."""
    return catalog.filter(F.col("reason").isNotNull()).select(
        "file_name", "feed", "reason", "bad_line_no"
    )


def report_header_drift(catalog: DataFrame, feeds: list[Feed]) -> DataFrame:
    """Per readable market file, the wanted measures its header lacks (in wanted order)."""
    out = None
    for feed in feeds:
        wanted = F.array(*[F.lit(m) for m in feed.measures])
        part = catalog.filter(
            F.col("reason").isNull() & F.col("file_name").contains(f"#{feed.dataset}#")
        ).select(
            "file_name",
            F.lit(feed.dataset).alias("feed"),
            archive_month(F.col("file_name")).alias("archive_month"),
            (F.col("n_header_fields") - ENVELOPE_FIELDS).cast("int").alias("n_header_columns"),
            F.filter(
                wanted,
                lambda m: ~F.array_contains(F.slice("header", ENVELOPE_FIELDS + 1, F.size("header")), m),
            ).alias("missing_wanted"),
        )
        out = part if out is None else out.unionByName(part)
    return out


def header_position(header: Column, name: str) -> Column:
    """1-based position of a column name in a header, searched after the
    envelope fields (whose table name may equal a column name); 0 if absent."""
    columns = F.slice(header, ENVELOPE_FIELDS + 1, F.greatest(F.size(header) - ENVELOPE_FIELDS, F.lit(0)))
    p = F.array_position(columns, F.lit(name)).cast("int")
    return F.when(p > 0, p + ENVELOPE_FIELDS).otherwise(F.lit(0))


def _positions(header: Column, names: list[str]) -> list[Column]:
    return [header_position(header, n).alias(f"_pos_{i}") for i, n in enumerate(names)]


def _field(fields: Column, pos: Column) -> Column:
    return F.when(pos > 0, F.try_element_at(fields, pos))


def bind_feed_lines(lines: DataFrame, catalog: DataFrame, feed: Feed,
                    keep_file: bool = False, await_headers: bool = False, keep_fields: tuple = ()) -> DataFrame:
    """Typed interval rows of one feed, each line bound to its own file's header.

    Files the catalog rejects are skipped; a strict feed instead fails the job
    on a rejected file or on a present but unparseable SETTLEMENTDATE.  With
    ``await_headers`` a file without a header is only skipped, as its header
    may still come.  ``keep_fields`` names further columns, which are added as
    text together with ``line_no``.
    Rows whose SETTLEMENTDATE does not parse or whose REGIONID is empty drop
    out, which removes banner and footer lines.
    """
    feed_files = catalog.filter(F.col("file_name").contains(f"#{feed.dataset}#"))
    if feed.strict:
        unreadable_file = F.col("reason").isNotNull() & (F.col("header").isNotNull() | F.lit(not await_headers))
        bad = feed_files.filter(unreadable_file).select("file_name", "reason", "bad_line_no").limit(1).collect()
        if bad:
            raise ValueError(f"unreadable {feed.dataset} file {bad[0]['file_name']}: {bad[0]['reason']}, line {bad[0]['bad_line_no']}")
    places = F.array(*(header_position(F.col("header"), m) for m in feed.measures)).alias("_places")
    texts = ["SETTLEMENTDATE", "REGIONID", *keep_fields]
    accepted = feed_files.filter(F.col("reason").isNull() & F.col("header").isNotNull()).select(
        "file_name", *_positions(F.col("header"), texts), places)
    data = lines.filter(feed_file_filter(feed.dataset) & (F.col("line_no") > 2)).select(
        "file_name", "line_no", csv_fields("line").alias("fields")
    )
    bound = data.join(checked_broadcast(accepted), "file_name").withColumn(
        "measures", to_doubles(F.transform("_places", lambda at: F.get("fields", at - 1))))
    fields = F.col("fields")
    sd_text = _field(fields, F.col("_pos_0"))
    region = _field(fields, F.col("_pos_1"))
    sd = parse_report_ts(sd_text)
    cols = [sd.alias("SETTLEMENTDATE"), region.alias("REGIONID"), *(F.get("measures", F.lit(i)).alias(m) for i, m in enumerate(feed.measures))]
    if keep_fields:
        cols += [F.col("line_no"), *(_field(fields, F.col(f"_pos_{i}")).alias(c) for i, c in enumerate(keep_fields, 2))]
    if keep_file:
        cols = [F.col("file_name")] + cols
    if feed.strict:
        unreadable = sd.isNull() & sd_text.isNotNull() & (sd_text != "")
        guard = F.when(
            unreadable,
            F.raise_error(F.concat(F.lit(f"unparseable SETTLEMENTDATE in {feed.dataset} file "),
                                   F.col("file_name"), F.lit(" line "), F.col("line_no").cast("string"))),
        ).otherwise(F.lit(True))
        bound = bound.filter(guard)
    typed = bound.select(*cols)
    return typed.filter(F.col("SETTLEMENTDATE").isNotNull() & F.col("REGIONID").isNotNull() & (F.col("REGIONID") != ""))


def dropped_interval_lines(lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """Lines of accepted files that give no interval row, with the first reason that applies.

    'bad_time' has no readable SETTLEMENTDATE, 'no_region' no REGIONID.  Banner
    and footer lines (record type ``C``) are not reported.
    """
    accepted = catalog.filter(F.col("reason").isNull()).select(
        "file_name", "feed", *_positions(F.col("header"), ["SETTLEMENTDATE", "REGIONID"]))
    data = lines.filter(F.col("line_no") > 2).join(accepted, "file_name").withColumn("fields", csv_fields("line"))
    time, region = (_field(F.col("fields"), F.col(f"_pos_{i}")) for i in range(2))
    reason = F.when(parse_report_ts(time).isNull(), F.lit("bad_time")).when(F.coalesce(region, F.lit("")) == "", F.lit("no_region"))
    return data.filter(F.get("fields", F.lit(0)) != "C").select(
        "file_name", "line_no", "feed", reason.alias("reason"), "line").filter(F.col("reason").isNotNull())


def outage_status_codes(lines: DataFrame) -> DataFrame:
    """Codes and descriptions of the outage status report, bound by header name."""
    norm = _normalized_name(F.col("file_name"))
    selected = lines.filter(norm.contains("NETWORK_OUTAGESTATUSCODE") & norm.endswith(".CSV"))
    parsed = selected.select("file_name", "line_no", csv_fields("line").alias("fields"))
    headers = parsed.filter(F.col("line_no") == 2).select(
        "file_name",
        header_position(F.col("fields"), "OUTAGESTATUSCODE").alias("_code"),
        header_position(F.col("fields"), "DESCRIPTION").alias("_desc"),
    )
    data = parsed.filter((F.col("line_no") != 2) & (F.get(F.col("fields"), 0) == "D"))
    bound = data.join(checked_broadcast(headers), "file_name")
    return bound.select(
        _field(F.col("fields"), F.col("_code")).alias("OUTAGESTATUSCODE"),
        _field(F.col("fields"), F.col("_desc")).alias("STATUS_DESCRIPTION"),
    )
