"""The program's business rules, as expressions over the standard column names."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from vouchline.functions.clock import (
    valid_zone_or_null,
    timestamp_literal,
    shift_days,
    to_local,
)
from vouchline.settings import Run

# Participant states, in typical referral lifecycle order.
ON_TIME = "on_time"
ACHIEVED = "achieved"
EXPIRED = "expired"
CLEAR = "clear"
OBSOLETE = "obsolete"
STATES = (ON_TIME, ACHIEVED, EXPIRED, CLEAR, OBSOLETE)

# Warehouse values that identify completed trips, suspicious trips and users who are not drivers.
COMPLETED_END_STATE = "drop off"
COMPLETED_END_STATE_KEY = 4
SHORT_TRIP_ALERTS = ("distance_too_short", "duration_too_short")
STRANGE_PRICING = "strange_journey"
NO_COMPANY = -1


def is_active() -> Column:
    """Check whether the participant is still included in refreshes and exports."""
    return F.col("state") != OBSOLETE


def is_running() -> Column:
    """Check whether the participant is still working towards the trip target."""
    return F.col("state") == ON_TIME


def met_target() -> Column:
    """Check whether the stored trip count meets the target. Return false if the target is null."""
    return F.expr("(do_num >= conditions_required_do) IS TRUE")


def is_marked_paid() -> Column:
    return F.col("bonus_request_id").isNotNull()


def is_driver() -> Column:
    """Check whether the user belongs to a company and is therefore eligible to refer others."""
    return F.col("fk_company_id") != NO_COMPANY


def not_self_referral() -> Column:
    return F.col("applicant_code") != F.col("applicant_email")


def in_lookback(run: Run) -> Column:
    """Check whether the trip's local date is within the enrollment lookback window.

    Consecutive windows overlap to capture late-arriving first trips.
    """
    return F.col("dt_start_local_at").between(run.lookback_start, run.yesterday)


def has_short_trip_alert() -> Column:
    """Check whether the trip is suspicious under version 1. Underscores in alert names match any single character."""
    patterns = ", ".join(f"'%{alert}%'" for alert in SHORT_TRIP_ALERTS)
    return F.expr(f"(alerts LIKE ANY ({patterns})) IS TRUE")


def is_priced_strange() -> Column:
    """Check whether the trip is suspicious under version 2."""
    return F.col("ds_pricing_source").eqNullSafe(STRANGE_PRICING)


def deadline(weeks: Column, run: Run) -> Column:
    """Return the first trip's local start time plus the allowed weeks and the grace period."""
    return shift_days("first_do_local_dttm", weeks.cast("long") * 7 + run.grace_days)


def local_now(run: Run) -> Column:
    """Return the run timestamp in the participant's time zone, or null if the zone is missing or invalid."""
    return to_local(timestamp_literal(run.as_of), valid_zone_or_null("timezone"))


def classify_state(valid_trips: Column, now: Column, run: Run) -> Column:
    """Return the participant's state at local time ``now``.

    The age-based states ``obsolete`` and ``clear`` take precedence, so ``achieved`` is not a terminal state.
    """
    deadline_col = F.col("dateline_dttm")
    return (
        F.when(deadline_col < shift_days(now, -run.retire_after_days), OBSOLETE)
        .when(deadline_col < shift_days(now, -run.clear_after_days), CLEAR)
        .when(valid_trips >= F.col("conditions_required_do"), ACHIEVED)
        .when(deadline_col > now, ON_TIME)
        .otherwise(EXPIRED)
    )
