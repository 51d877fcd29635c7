"""A panel refreshed delivery by delivery equals one built from everything that has arrived."""

from __future__ import annotations

import datetime as dt

import pytest

from voltgrid.plans import panel as pn
from voltgrid.sources.tables import INPUT_TABLES, read_table
from voltgrid.streaming import incremental_panel as ip


def _rows(df, columns):
    return {(r["Date"], r["RegionID"]): tuple(r[c] for c in columns) for r in df.collect()}


def _near(row):
    return pytest.approx(row, rel=1e-9, nan_ok=True) if None not in row else tuple(None if v is None else pytest.approx(v, rel=1e-9) for v in row)


def test_changes_lead_from_the_first_panel_to_the_last(spark, sf0001, tmp_path):
    tables = [read_table(spark, sf0001, name) for name in INPUT_TABLES]
    state = str(tmp_path / "state")
    changes = ip.panel_changes(spark, sf0001, state).orderBy("DeliveryNo").collect()
    copy = _rows(pn.build_panel(**pn.daily_tables(*tables)), ip.MEASURES)
    for r in changes:
        key, values = (r["Date"], r["RegionID"]), tuple(r[m] for m in ip.MEASURES)
        assert (r["ChangeType"] == "insert") == (key not in copy)
        if r["ChangeType"] == "delete":
            del copy[key]
        else:
            assert copy.get(key) != values
            copy[key] = values
    late = read_table(spark, sf0001, "late_report_lines").drop("delivery_no")
    want = _rows(pn.build_panel(**pn.daily_tables(tables[0].unionByName(late), *tables[1:])), ip.MEASURES)
    written = _rows(ip.BatchFolders(spark, state).latest_snapshot()[1], ip.MEASURES)
    assert changes and copy.keys() == want.keys() == written.keys()
    for key, row in want.items():
        assert copy[key] == _near(row) and written[key] == _near(row)


def test_row_changes(spark):
    # Made-up rows: same but for rounding, changed, gone, new, and NULL on both sides.
    day = dt.date(2020, 1, 1)
    frame = lambda rows: spark.createDataFrame([(day, *r) for r in rows], "Date date, RegionID string, a double, b long")
    before = frame([("same", 0.1 + 0.2, 1), ("changed", 1.0, 1), ("gone", 1.0, 1), ("empty", None, None), ("filled", None, 2)])
    after = frame([("same", 0.3, 1), ("changed", 1.0, 2), ("new", None, None), ("empty", None, None), ("filled", 0.0, 2)])
    found = {r["RegionID"]: (r["ChangeType"], r["a"], r["b"]) for r in ip.row_changes(before, after, ["a", "b"]).collect()}
    assert found == {"changed": ("update", 1.0, 2), "gone": ("delete", None, None), "new": ("insert", None, None), "filled": ("update", 0.0, 2)}
