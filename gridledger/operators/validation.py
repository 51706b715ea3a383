"""Row validation before the clean layer.

Each rule set returns the first reason a raw row fails, or NULL for a valid row.  Rules are
tried in a fixed order: malformed line, missing key, non-finite measure, timestamp off the
five-minute grid, unknown region.  NULL measures and prices beyond the market limits are
valid: they are facts the market reports, not transmission errors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from gridledger import config
from gridledger.functions import canonical_code, is_blank, is_non_finite, is_on_grid

MALFORMED = "malformed"
NULL_KEY = "null_key"
NON_FINITE = "non_finite"
OFF_GRID = "off_grid"
UNKNOWN_REGION = "unknown_region"

REASONS = (MALFORMED, NULL_KEY, NON_FINITE, OFF_GRID, UNKNOWN_REGION)


def _any(conditions: list[Column]) -> Column:
    out = conditions[0]
    for c in conditions[1:]:
        out = out | c
    return out


def known_region(region: Column | str) -> Column:
    return canonical_code(region).isin(*config.REGIONS)


def price_reject_reason(corrupt: str = "_corrupt_record") -> Column:
    """First failing rule of a raw price row."""
    t, region = F.col("interval_datetime"), F.col("region_id")
    measures = ["rrp", "total_demand_mw", "scheduled_generation_mw"]
    return (
        F.when(F.col(corrupt).isNotNull(), F.lit(MALFORMED))
        .when(t.isNull() | is_blank(region), F.lit(NULL_KEY))
        .when(_any([is_non_finite(m) for m in measures]), F.lit(NON_FINITE))
        .when(~is_on_grid(t), F.lit(OFF_GRID))
        .when(~known_region(region), F.lit(UNKNOWN_REGION))
    )


def dispatch_reject_reason(corrupt: str = "_corrupt_record") -> Column:
    """First failing rule of a raw unit dispatch row; a NULL region is valid (the register fills it)."""
    t, region = F.col("interval_datetime"), F.col("region_id")
    return (
        F.when(F.col(corrupt).isNotNull(), F.lit(MALFORMED))
        .when(t.isNull() | is_blank("duid"), F.lit(NULL_KEY))
        .when(is_non_finite("dispatch_mw") | is_non_finite("availability_mw"), F.lit(NON_FINITE))
        .when(~is_on_grid(t), F.lit(OFF_GRID))
        .when(region.isNotNull() & ~known_region(region), F.lit(UNKNOWN_REGION))
    )


def register_reject_reason(corrupt: str = "_corrupt_record") -> Column:
    """First failing rule of a raw register row."""
    return F.when(F.col(corrupt).isNotNull(), F.lit(MALFORMED)).when(is_blank("duid"), F.lit(NULL_KEY))
