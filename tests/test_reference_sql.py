"""Every query with reference SQL returns exactly what the SQL states (sf0.01)."""

from __future__ import annotations

import pytest

from helpers import rows_of, run_sql, same_rows
from voltgrid.plans import market, outages, weather
from voltgrid.plans.checks import reference_sql

QUERIES = {
    "outage_time_rejects": outages.run_outage_time_rejects,
    "clean_outages": outages.run_clean_outages,
    "substation_ids": outages.run_substation_ids,
    "gazetteer_candidates": outages.run_gazetteer_candidates,
    "missing_archives": market.missing_archives,
    "route_report_files": market.report_file_routes,
    "route_weather_files": weather.run_route_weather_files,
    "weather_dropped_dates": weather.run_weather_dropped_dates,
    "regional_weather": weather.run_regional_weather,
    "outage_status_codes": market.status_codes,
    "rejected_report_files": market.rejected_market_files,
}


def test_every_sql_has_a_query():
    assert set(reference_sql()) == set(QUERIES)


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_query_matches_sql(spark, sf001, name):
    got = QUERIES[name](spark, sf001).toPandas()
    want = run_sql(sf001, reference_sql()[name])
    cols = list(got.columns)
    assert sorted(cols) == sorted(want.columns)
    assert same_rows(rows_of(got, cols), rows_of(want, cols))
