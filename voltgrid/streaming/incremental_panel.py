"""Incremental daily regional panel: only days whose inputs changed are joined and written again.

Each of the five daily tables behind the panel keeps its own state:

* the three market tables take the report lines that have arrived and parse only
  files that gained some;
* outages and weather come as whole tables, and the rows that differ from the
  stored ones replace them.

Every table notes which (Date, RegionID) groups it replaced.  The panel collects
the groups noted since its own last version, joins the five tables for these
alone and replaces exactly their rows.  A version becomes current only once
complete, so a run stopped anywhere leaves the previous one in place and the
next run finds the same groups again.  The written panel therefore always equals
a full rebuild over everything that has arrived.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import partial, reduce

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from voltgrid import feeds as fd
from voltgrid.plans import panel as pn
from voltgrid.plans.outages import daily_outages_lazy
from voltgrid.plans.weather import regional_weather
from voltgrid.session import checkpoint_dir, materialize, new_run_dir
from voltgrid.sources.tables import read_table
from voltgrid.streaming.incremental import refresh_daily_feed
from voltgrid.streaming.state import BatchFolders

FEEDS = {"dispatch": fd.DISPATCH_PRICE, "trading": fd.TRADING_PRICE, "summary": fd.REGION_SUMMARY}
MEASURES = [c for c in pn.RETURNED if c not in pn.KEYS]
# Sums over the same readings differ in their last digits when they are added in another order.
ROUNDING = 1e-9


def _differs(a: Column, b: Column) -> Column:
    near = F.abs(a - b) <= ROUNDING * F.greatest(F.abs(a), F.abs(b))
    return ~(a.eqNullSafe(b) | F.coalesce(near, F.lit(False)))


def row_changes(before: DataFrame, after: DataFrame, measures: list[str]) -> DataFrame:
    """Keys whose row is new, gone or differs in a measure, with ``ChangeType`` and the measures as they are ``after``.

    Two NULLs are equal, and so are numbers that differ by rounding only.
    """
    row = lambda df, name: df.select(*pn.KEYS, F.struct(*measures).alias(name))
    both = row(before, "old").join(row(after, "new"), pn.KEYS, "full")
    differs = reduce(Column.__or__, [_differs(F.col(f"old.{m}"), F.col(f"new.{m}")) for m in measures])
    kind = (F.when(F.col("old").isNull(), "insert").when(F.col("new").isNull(), "delete").when(differs, "update"))
    return both.select(*pn.KEYS, kind.alias("ChangeType"), *[F.col(f"new.{m}").alias(m) for m in measures]).filter("ChangeType is not null")


def _refresh_table(st: BatchFolders, fresh: DataFrame | None) -> DataFrame:
    """Replace the stored rows that differ from ``fresh`` (None: nothing new) and return the stored table."""
    _, held = st.latest_snapshot()
    if fresh is None:
        return held
    fresh = materialize(fresh.filter("Date is not null and RegionID is not null"))
    before = fresh.limit(0) if held is None else held
    changed = materialize(row_changes(before, fresh, [c for c in fresh.columns if c not in pn.KEYS]).select(*pn.KEYS))
    if held is None or not changed.isEmpty():
        st.upsert(fresh.join(changed, pn.KEYS, "left_semi"), changed, BatchFolders.new_batch_id())
    return st.latest_snapshot()[1] if not fresh.isEmpty() else fresh


def refresh_panel(spark: SparkSession, state_dir: str, lines: DataFrame, outages: DataFrame | None = None,
                  weather: DataFrame | None = None, delivery: int | None = None) -> DataFrame:
    """One incremental run; returns the written panel with all measures.

    ``lines`` are report lines that have arrived, known ones included or not.
    ``outages`` and ``weather`` are the daily tables as they are now, or None
    where nothing changed since the last run; the first run needs both.  With a
    ``delivery`` number, the rows that the run changes are written to the log
    that ``delivered_changes`` reads.
    """
    checkpoint_dir(spark)
    panel = BatchFolders(spark, state_dir)
    parts = {name: BatchFolders(spark, f"{panel.root}/{name}") for name in (*FEEDS, "outages", "weather")}
    steps = {name: partial(refresh_daily_feed, spark, lines, feed, parts[name].root) for name, feed in FEEDS.items()}
    steps |= {name: partial(_refresh_table, parts[name], fresh) for name, fresh in (("outages", outages), ("weather", weather))}
    # The five tables don't depend on one another, and the small jobs of one leave most of a cluster idle.
    with ThreadPoolExecutor(len(steps)) as pool:
        running = {name: pool.submit(inheritable_thread_target(spark)(step)) for name, step in steps.items()}
        daily = {name: step.result() for name, step in running.items()}
    version, held = panel.latest_snapshot()
    noted = [groups.toDF(*pn.KEYS) for st in parts.values() if (groups := st.touched_after(version)) is not None]
    touched = materialize(reduce(DataFrame.union, noted).dropna().distinct()) if noted else None
    if touched is not None and not touched.isEmpty():
        keyed = {name: table.withColumnsRenamed({"DATE": "Date", "REGIONID": "RegionID"}) for name, table in daily.items()}
        fresh = materialize(pn.build_panel(**{name: table.join(F.broadcast(touched), pn.KEYS, "left_semi") for name, table in keyed.items()}))
        batch = BatchFolders.new_batch_id()
        if delivery is not None:
            before = fresh.limit(0) if held is None else held.join(touched, pn.KEYS, "left_semi")
            panel.write(row_changes(before, fresh, MEASURES).select(F.lit(delivery).alias("DeliveryNo"), "*"), "changes", batch)
        panel.upsert(fresh, touched, batch)
        held = panel.latest_snapshot()[1]
    return held


def delivered_changes(spark: SparkSession, state_dir: str) -> DataFrame | None:
    """The panel rows that each delivery added, changed or removed; None before the first delivery with changes."""
    st = BatchFolders(spark, state_dir)
    current = set(st.batches("manifest"))
    log = st.read("changes", [b for b in st.batches("changes") if b in current])
    return None if log is None else log.drop("batch")


def _load(spark: SparkSession, data_dir: str, state_dir: str) -> DataFrame:
    return refresh_panel(spark, state_dir, read_table(spark, data_dir, "report_lines"), daily_outages_lazy(spark, data_dir),
                         regional_weather(read_table(spark, data_dir, "weather_daily")).drop("city"))


def incremental_master_panel(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Incremental run of the regional panel (fresh state unless ``state_dir`` is given)."""
    return pn.returned_columns(pn.in_study(_load(spark, data_dir, state_dir or new_run_dir(spark, "incremental_master_panel"))))


def panel_changes(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """The panel rows that each late delivery of report lines adds, changes or removes, so that copies can follow.

    The panel is loaded first and then brought up to date delivery by delivery;
    panel and changes are written under ``state_dir`` (fresh unless given).
    """
    state_dir = state_dir or new_run_dir(spark, "panel_changes")
    panel = _load(spark, data_dir, state_dir)
    late = read_table(spark, data_dir, "late_report_lines")
    for delivery in sorted(r[0] for r in late.select("delivery_no").distinct().collect()):
        panel = refresh_panel(spark, state_dir, late.filter(F.col("delivery_no") == delivery), delivery=delivery)
    changes = delivered_changes(spark, state_dir)
    if changes is None:
        changes = row_changes(panel, panel.limit(0), MEASURES).limit(0).select(F.lit(0).alias("DeliveryNo"), "*")
    return changes
