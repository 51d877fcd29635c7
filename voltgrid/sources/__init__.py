"""Readers for the raw inputs: market report lines, outage reports, weather, gazetteer."""
