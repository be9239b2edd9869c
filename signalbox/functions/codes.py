"""GTFS and GTFS-Realtime enum codes, and column expressions that interpret them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# calendar_dates.exception_type
DATE_ADDED, DATE_REMOVED = 1, 2

# transfers.transfer_type
TRANSFER_TIMED = 1
TRANSFER_MINIMUM_TIME = 2
TRANSFER_IMPOSSIBLE = 3
TRANSFER_STAY_SEATED = 4

# stop_times.pickup_type and drop_off_type
NOT_ALLOWED = 1

# trips.wheelchair_accessible and bikes_allowed
FLAG_YES, FLAG_NO = "1", "2"

# GTFS-Realtime scheduleRelationship of a cancelled trip, as numeric code and enum name.
TRIP_CANCELLED = ("3", "CANCELED")

# Labels for GTFS-Realtime alert causes and effects, starting at code 1.
CAUSES = (
    "unknown",
    "other",
    "technical_problem",
    "strike",
    "demonstration",
    "accident",
    "holiday",
    "weather",
    "maintenance",
    "construction",
    "police_activity",
    "medical_emergency",
)
EFFECTS = (
    "no_service",
    "reduced_service",
    "significant_delays",
    "detour",
    "additional_service",
    "modified_service",
    "other_effect",
    "unknown_effect",
    "stop_moved",
    "no_effect",
    "accessibility_issue",
)

# Labels for the weekly frequency categories.
HIGH_FREQUENCY = "High Frequency"
MEDIUM_FREQUENCY = "Medium Frequency"
LOW_FREQUENCY = "Low Frequency/Special"

LATE_SECONDS = 300


def code_label(code: Column, labels: Sequence[str]) -> Column:
    """Map a 1-based code to its label. Null and unknown codes map to 'unspecified'."""
    label = F.element_at(F.lit(list(labels)), code.try_cast("int"))
    return F.when(code.between(1, len(labels)), label).otherwise("unspecified")


def _either_flag_equals(value: str) -> Column:
    return F.col("wheelchair_accessible").eqNullSafe(value) | F.col(
        "bikes_allowed"
    ).eqNullSafe(value)


def flag_accessible() -> Column:
    """Return whether a trip is wheelchair accessible or allows bikes. Missing values count as no."""
    return _either_flag_equals(FLAG_YES)


def flag_accessibility_unknown() -> Column:
    """Return whether a trip's wheelchair and bike flags are both unspecified (neither yes nor no)."""
    return ~(_either_flag_equals(FLAG_YES) | _either_flag_equals(FLAG_NO))


def classify_frequency(rate: Column, high: float = 5, medium: float = 2) -> Column:
    """Map a rate in days per week to a frequency category. A null rate maps to the lowest category."""
    return (
        F.when(rate >= high, HIGH_FREQUENCY)
        .when(rate >= medium, MEDIUM_FREQUENCY)
        .otherwise(LOW_FREQUENCY)
    )


def may_board() -> Column:
    """Return whether a stop time allows pickup."""
    return ~F.col("pickup_type").eqNullSafe(NOT_ALLOWED)


def may_alight() -> Column:
    """Return whether a stop time allows drop-off."""
    return ~F.col("drop_off_type").eqNullSafe(NOT_ALLOWED)


def is_late(delay_column: str = "arrival_delay") -> Column:
    """Return whether a delay meets or exceeds the five-minute lateness threshold."""
    return F.col(delay_column) >= LATE_SECONDS
