"""Market constants and defaults shared by every layer."""

from __future__ import annotations

import datetime as dt

# The five market regions.
REGIONS = ("NSW1", "QLD1", "VIC1", "SA1", "TAS1")

# Fuel codes the dispatch feed and the register use.
FUEL_CODES = (
    "WIND",
    "SOLAR_UTILITY",
    "HYDRO",
    "BLACK_COAL",
    "BROWN_COAL",
    "GAS_OCGT",
    "GAS_CCGT",
    "BATTERY_STORAGE",
)

# Fuel codes rolled into the single "Renewables" category of the generation mix report.
RENEWABLES = ("WIND", "SOLAR_UTILITY", "HYDRO")
RENEWABLES_CATEGORY = "Renewables"

# Market price limits in $/MWh, in force from 1 July 2024.
PRICE_CAP = 17500.0
PRICE_FLOOR = -1000.0

# Length of one dispatch interval and the number of intervals in a trading day.
INTERVAL_MINUTES = 5
INTERVALS_PER_DAY = 288

# Market time is UTC+10 all year (no daylight saving).
MARKET_UTC_OFFSET_HOURS = 10

# Daily files are due by 09:00 market time on their delivery date.
DELIVERY_DEADLINE = dt.time(9, 0)

# Feed names as the landing system labels files.
FEED_PRICES = "dispatch_intervals"
FEED_DISPATCH = "unit_dispatch"
FEED_REGISTER = "reference_generators"
FEEDS = (FEED_DISPATCH, FEED_PRICES, FEED_REGISTER)
DAILY_FEEDS = (FEED_DISPATCH, FEED_PRICES)

# The address that each dispatch mailbox's own files come from.
DISPATCH_SENDER = "dispatch-feed@{mailbox}.meterline.example"

# Report defaults.
DEFAULT_REPORT_MONTH = "2024-08"
DEFAULT_TOP_N = 10

# Quality gate defaults.
MIN_ROWS = 1
MAX_NULL_SHARE = 0.05

# Price analytics defaults.
SPIKE_THRESHOLD = 300.0
# Price change between consecutive intervals, $/MWh, above which a step counts as a jump.
JUMP_THRESHOLD = 300.0

