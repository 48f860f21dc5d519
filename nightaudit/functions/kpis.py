"""Hotel KPI formulas at the hotel-day grain."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, map_from_arrays, try_element_at

from nightaudit.functions.numbers import ratio

# Assumed gross operating profit margin by market segment.
SEGMENT_MARGINS = {
    "Beachfront Luxury": 0.62,
    "All-Inclusive": 0.58,
    "Family Resort": 0.52,
    "Urban": 0.46,
    "Wellness": 0.55,
}
DEFAULT_MARGIN = 0.50


def occupancy_pct(rate: Column) -> Column:
    """Convert an occupancy rate between 0 and 1 to an unrounded percentage."""
    return rate * 100


def revpar(revenue: Column, rooms: Column) -> Column:
    """Compute revenue per available room, rounded to two decimals. Returns null if the room count is 0."""
    return F.round(ratio(revenue, rooms), 2)


def gop_proxy(
    revenue: Column,
    segment: Column,
    margins: Mapping[str, float] = SEGMENT_MARGINS,
    default: float = DEFAULT_MARGIN,
) -> Column:
    """Estimate gross operating profit from the segment's margin, rounded to two decimals."""
    margin_by_segment = map_from_arrays(lit(list(margins)), lit(list(margins.values())))
    return F.round(
        revenue * coalesce(try_element_at(margin_by_segment, segment), lit(default)), 2
    )
