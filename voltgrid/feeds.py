"""The market feeds the daily jobs read and the fixed names of the study.

The measure lists are the columns each feed's daily job keeps, in the order
its tables list them; they must match the market's report column names
exactly (case included).
"""

from __future__ import annotations

from dataclasses import dataclass, field

# Dispatch price measures kept by the dispatch price job (41, in table order).
DISPATCH_PRICE_MEASURES = [
    "RRP", "ROP",
    "RAISE6SECRRP", "RAISE60SECRRP", "RAISE5MINRRP", "RAISEREGRRP", "RAISE1SECRRP",
    "RAISE6SECROP", "RAISE60SECROP", "RAISE5MINROP", "RAISEREGROP", "RAISE1SECROP",
    "LOWER6SECRRP", "LOWER60SECRRP", "LOWER5MINRRP", "LOWERREGRRP",
    "LOWER6SECROP", "LOWER60SECROP", "LOWER5MINROP", "LOWERREGROP",
    "PRE_AP_ENERGY_PRICE", "PRE_AP_RAISE6_PRICE", "PRE_AP_RAISE60_PRICE", "PRE_AP_RAISE5MIN_PRICE",
    "PRE_AP_RAISEREG_PRICE", "PRE_AP_LOWER6_PRICE", "PRE_AP_LOWER60_PRICE", "PRE_AP_LOWER5MIN_PRICE",
    "PRE_AP_LOWERREG_PRICE", "PRE_AP_RAISE1_PRICE",
    "CUMUL_PRE_AP_ENERGY_PRICE", "CUMUL_PRE_AP_RAISE6_PRICE", "CUMUL_PRE_AP_RAISE60_PRICE",
    "CUMUL_PRE_AP_RAISE5MIN_PRICE", "CUMUL_PRE_AP_RAISEREG_PRICE", "CUMUL_PRE_AP_LOWER6_PRICE",
    "CUMUL_PRE_AP_LOWER60_PRICE", "CUMUL_PRE_AP_LOWER5MIN_PRICE", "CUMUL_PRE_AP_LOWERREG_PRICE",
    "CUMUL_PRE_AP_RAISE1_PRICE", "CUMUL_PRE_AP_LOWER1_PRICE",
]
# Averaged but left out of the daily dispatch price table.
DISPATCH_PRICE_DROPPED = [
    "RAISE1SECRRP", "RAISE1SECROP", "PRE_AP_RAISE1_PRICE",
    "CUMUL_PRE_AP_RAISE1_PRICE", "CUMUL_PRE_AP_LOWER1_PRICE",
]

# Regional demand, supply and reserve measures (26, in table order).
REGION_SUMMARY_MEASURES = [
    "TOTALDEMAND", "AVAILABLEGENERATION", "DEMANDFORECAST", "DISPATCHABLEGENERATION",
    "DISPATCHABLELOAD", "INITIALSUPPLY", "CLEAREDSUPPLY", "DEMAND_AND_NONSCHEDGEN",
    "TOTALINTERMITTENTGENERATION",
    "LOWER5MINLOCALDISPATCH", "LOWER60SECLOCALDISPATCH", "LOWER6SECLOCALDISPATCH",
    "RAISE5MINLOCALDISPATCH", "RAISE60SECLOCALDISPATCH", "RAISE6SECLOCALDISPATCH",
    "AGGREGATEDISPATCHERROR", "LOWERREGLOCALDISPATCH", "RAISEREGLOCALDISPATCH",
    "RAISE6SECACTUALAVAILABILITY", "RAISE60SECACTUALAVAILABILITY", "RAISE5MINACTUALAVAILABILITY",
    "RAISEREGACTUALAVAILABILITY", "LOWER6SECACTUALAVAILABILITY", "LOWER60SECACTUALAVAILABILITY",
    "LOWER5MINACTUALAVAILABILITY", "LOWERREGACTUALAVAILABILITY",
]

# Trading price measures (22, in table order).
TRADING_PRICE_MEASURES = [
    "RRP", "ROP",
    "RAISE6SECRRP", "RAISE6SECROP", "RAISE60SECRRP", "RAISE60SECROP",
    "RAISE5MINRRP", "RAISE5MINROP", "RAISEREGRRP", "RAISEREGROP",
    "LOWER6SECRRP", "LOWER6SECROP", "LOWER60SECRRP", "LOWER60SECROP",
    "LOWER5MINRRP", "LOWER5MINROP", "LOWERREGRRP", "LOWERREGROP",
    "RAISE1SECRRP", "RAISE1SECROP", "LOWER1SECRRP", "LOWER1SECROP",
]
# Averaged but left out of the daily trading price table.
TRADING_PRICE_DROPPED = ["RAISE1SECRRP", "RAISE1SECROP", "LOWER1SECRRP", "LOWER1SECROP"]

# The five market regions and the states and weather stations that stand for them.
REGIONS = ["NSW1", "QLD1", "SA1", "TAS1", "VIC1"]
STATE_REGION = {
    "Queensland": "QLD1",
    "New South Wales": "NSW1",
    "South Australia": "SA1",
    "Victoria": "VIC1",
    "Tasmania": "TAS1",
}
CITY_REGION = {
    "brisbane": "QLD1",
    "sydney": "NSW1",
    "melbourne": "VIC1",
    "adelaide": "SA1",
    "hobart": "TAS1",
}
STUDY_CITIES = ["brisbane", "sydney", "melbourne", "adelaide", "hobart"]

# Study period, both ends inclusive.
STUDY_START = "2018-01-01"
STUDY_END = "2024-12-31"

# Datasets whose monthly archives are fetched, and the archive months.
ARCHIVE_DATASETS = [
    "DISPATCHPRICE", "DISPATCHREGIONSUM", "PREDISPATCHPRICE",
    "PREDISPATCHPRICESENSITIVITIE", "PREDISPATCHREGIONSUM", "TRADINGPRICE",
]
ARCHIVE_D_INFIX = ["PREDISPATCHPRICE", "PREDISPATCHPRICESENSITIVITIE", "PREDISPATCHREGIONSUM"]
ARCHIVE_FIRST_MONTH = "2018-01-01"
ARCHIVE_LAST_MONTH = "2024-07-01"


@dataclass(frozen=True)
class Feed:
    """One market report feed: which files, which measures, how strict."""

    name: str
    dataset: str
    measures: list = field(default_factory=list)
    dropped: list = field(default_factory=list)
    # A strict feed fails the job on an unreadable file instead of skipping it.
    strict: bool = False

    @property
    def daily_measures(self) -> list:
        return [m for m in self.measures if m not in self.dropped]


DISPATCH_PRICE = Feed("dispatch_price", "DISPATCHPRICE", DISPATCH_PRICE_MEASURES, DISPATCH_PRICE_DROPPED)
REGION_SUMMARY = Feed("region_summary", "DISPATCHREGIONSUM", REGION_SUMMARY_MEASURES, [])
TRADING_PRICE = Feed("trading_price", "TRADINGPRICE", TRADING_PRICE_MEASURES, TRADING_PRICE_DROPPED, strict=True)
FEEDS = [DISPATCH_PRICE, REGION_SUMMARY, TRADING_PRICE]

# Columns shared by both price feeds; the panel suffixes them by feed.
PRICE_OVERLAP = [m for m in DISPATCH_PRICE.daily_measures if m in TRADING_PRICE.daily_measures]
