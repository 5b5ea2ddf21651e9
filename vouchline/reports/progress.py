"""Reports on participants' progress towards their trip targets."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vouchline.functions import rules
from vouchline.functions.choices import first_matching_label
from vouchline.functions.clock import (
    to_date,
    interval_literal,
    seconds_between,
    shift_days,
)
from vouchline.operators import progress
from vouchline.operators.relational import first_per_key, lookup_join, union_all
from vouchline.operators.sequences import number_first_rows, time_block
from vouchline.operators.trips import valid_trips
from vouchline.settings import DEFAULT_RUN, Run, Version
from vouchline.sources.scratch import materialize
from vouchline.sources.tables import Source, Tables

GOAL_COLUMNS = ("applicant_id", "dateline_dttm", "conditions_required_do")


def preview_participant_status(
    spark: SparkSession, source: Source, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Return the trip counts and state that a refresh would give each referred driver, without writing them."""
    tables = Tables(spark, source, *progress.INPUTS[run.version])
    refreshed = progress.refresh_participants(tables, tables.participants, run)
    return refreshed.select(*GOAL_COLUMNS, "godfather_id", *progress.PROGRESS_COLUMNS)


def get_qualifying_trips(spark: SparkSession, source: Source) -> DataFrame:
    """Return the trips included in each active applicant's version 1 count, for resolving driver disputes."""
    tables = Tables(spark, source, *progress.INPUTS[Version.V1])
    deadline_ranges = progress.deadline_ranges(
        tables.participants.where(rules.is_active())
    )
    return progress.qualifying_trips(tables.trips, tables, deadline_ranges).selectExpr(
        "applicant_id",
        "last_deadline AS dateline_dttm",
        "sk_journey",
        "id_journey",
        "region_id",
        "local_start",
        "is_alerted",
    )


def count_trips_by_time_zone(spark: SparkSession, source: Source) -> DataFrame:
    """Count completed and alerted trips before the deadline, per active participant and trip time zone."""
    tables = Tables(spark, source, *progress.INPUTS[Version.V1])
    trip_counts = progress.alert_tallies(tables, tables.participants)
    return _count_by_time_zone(
        tables.participants.where(rules.is_active()), trip_counts
    )


def count_priced_trips_by_time_zone(spark: SparkSession, source: Source) -> DataFrame:
    """Count staged trips before the deadline, per running participant and trip time zone.

    Uses the version 2 rules, which treat trips with pricing anomalies as suspicious.
    """
    tables = Tables(spark, source, *progress.INPUTS[Version.V2])
    trip_counts = progress.pricing_tallies(tables, tables.participants)
    return _count_by_time_zone(
        tables.participants.where(rules.is_running()), trip_counts
    )


def _count_by_time_zone(participants: DataFrame, trip_counts: DataFrame) -> DataFrame:
    sum_exprs = (F.sum(name).alias(name) for name in progress.WEIGHTS)
    trip_counts = materialize(
        trip_counts.groupBy("applicant_id", "time_zone", "counts_from").agg(*sum_exprs)
    )
    time_zones = trip_counts.select("applicant_id", "time_zone").distinct()
    goals = (
        participants.select(*GOAL_COLUMNS).distinct().join(time_zones, "applicant_id")
    )
    totals = progress.count_before_deadlines(goals, trip_counts, by=["time_zone"])
    return goals.join(
        totals, ["applicant_id", "dateline_dttm", "time_zone"]
    ).selectExpr(
        *GOAL_COLUMNS,
        "time_zone",
        "completed AS completed_trips",
        "suspicious AS suspicious_trips",
    )


def compare_refresh_versions(
    spark: SparkSession, source: Source, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Compare the states and trip counts produced by version 1 and version 2 of the refresh, per region."""
    tables = Tables(spark, source, *progress.INPUTS[Version.V2])
    df = tables.participants.selectExpr(
        "*", "state AS stored_state", "do_num AS stored_do_num"
    )
    for version in Version:
        trip_counts = progress.count_trips(tables, tables.participants, version)
        df = (
            progress.apply_progress(df, trip_counts, run.under(version))
            .withColumnsRenamed(
                {"state": f"state_{version}", "do_num": f"do_num_{version}"}
            )
            .selectExpr("*", "stored_state AS state", "stored_do_num AS do_num")
        )
    return df.groupBy(
        F.col("first_do_region_id").alias("region_id"),
        "stored_state",
        "state_v1",
        "state_v2",
    ).agg(
        F.count("*").alias("participant_rows"),
        F.expr("count_if(do_num_v1 != do_num_v2) AS rows_with_other_count"),
        F.sum("do_num_v1").alias("do_num_v1"),
        F.sum("do_num_v2").alias("do_num_v2"),
    )


def find_stuck_participants(
    spark: SparkSession, source: Source, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Return participants who stay in every export because the refresh will never retire them, with the reason."""
    tables = Tables(spark, source, *progress.INPUTS[run.version])
    is_overdue = F.col("dateline_dttm") < shift_days(
        "local_now", -run.retire_after_days
    )
    reasons = {
        "no_deadline": "dateline_dttm IS NULL",
        "no_zone": "local_now IS NULL",
        "no_trips": is_overdue & rules.is_running(),
        "frozen": is_overdue,
    }
    # A refresh changes neither the deadline nor the time zone, so only these rows can end up stuck.
    candidates = tables.participants.withColumn(
        "local_now", rules.local_now(run)
    ).where(F.coalesce(is_overdue, F.lit(True)))
    return (
        progress.refresh_participants(tables, candidates, run)
        .where(rules.is_active())
        .select(
            "applicant_id",
            "godfather_id",
            "state",
            "dateline_dttm",
            first_matching_label(reasons).alias("reason"),
            F.date_diff(to_date("local_now"), to_date("dateline_dttm")).alias(
                "days_overdue"
            ),
        )
    )


def build_deadline_reminders(
    spark: SparkSession,
    source: Source,
    run: Run = DEFAULT_RUN,
    notice_period: timedelta = timedelta(days=3),
) -> DataFrame:
    """Return running participants who are below target and near their deadline, with trips and hours remaining."""
    tables = Tables(spark, source, *progress.INPUTS[run.version])
    deadline = F.col("dateline_dttm")
    now = F.col("local_now")
    due_soon = tables.participants.withColumn("local_now", rules.local_now(run)).where(
        (deadline > now) & (deadline <= now + interval_literal(notice_period))
    )
    below_target = (
        progress.refresh_participants(tables, due_soon, run)
        .where(rules.is_running())
        .select(
            "applicant_id",
            "godfather_id",
            "dateline_dttm",
            F.expr("bigint(conditions_required_do) - do_num AS trips_missing"),
            F.floor(seconds_between(now, deadline) / 3600)
            .cast("int")
            .alias("hours_left"),
        )
        .where("trips_missing > 0")
    )
    return first_per_key(
        below_target, "applicant_id", ["dateline_dttm", "trips_missing", "godfather_id"]
    )


def compute_time_to_target(spark: SparkSession, source: Source) -> DataFrame:
    """Return the valid trip that met each participant's target, if any, and whether it started before the deadline."""
    tables = Tables(spark, source, *progress.INPUTS[Version.V2])
    goals = tables.participants.where(
        "dateline_dttm IS NOT NULL AND conditions_required_do >= 1"
    ).select(*GOAL_COLUMNS)
    trips = valid_trips(tables, goals.select("applicant_id").distinct())
    max_target = goals.agg(F.max("conditions_required_do")).first()[0] or 1
    ranked_trips = number_first_rows(
        trips,
        "applicant_id",
        ["local_start", "sk_journey"],
        time_block("local_start"),
        max_target,
    )
    totals = trips.groupBy("applicant_id").agg(
        F.count("local_start").alias("valid_trips")
    )
    target_ranks = goals.distinct().withColumn("place", F.col("conditions_required_do"))
    return lookup_join(
        target_ranks.join(ranked_trips, ["applicant_id", "place"], "left"),
        totals,
        "applicant_id",
        "left",
    ).selectExpr(
        *GOAL_COLUMNS,
        "coalesce(valid_trips, 0) AS valid_trips",
        "sk_journey AS deciding_trip",
        "local_start AS reached_at_local",
        "(local_start < dateline_dttm) IS TRUE AS in_time",
    )


def compute_daily_progress(
    spark: SparkSession, source: Source, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Compute each applicant's daily and cumulative valid trips, from first trip to the earlier of deadline and today.

    Only the first day and days with trips are aggregated and sorted. Days without trips are gap-filled at the end.
    """
    tables = Tables(spark, source, *progress.INPUTS[Version.V2])
    date_ranges = (
        tables.participants.groupBy("applicant_id")
        .agg(
            to_date(F.min("first_do_local_dttm")).alias("first_day"),
            F.max("dateline_dttm").alias("deadline"),
        )
        .where("first_day IS NOT NULL AND deadline IS NOT NULL")
    )
    last_day = F.least(to_date("deadline"), F.lit(run.today))
    first_days = date_ranges.where(F.col("first_day") <= last_day).select(
        "applicant_id", F.col("first_day").alias("day"), last_day.alias("last_day")
    )
    trips = valid_trips(tables, date_ranges.drop("first_day"), before=F.col("deadline"))
    day_window = Window.partitionBy("applicant_id").orderBy("day")
    cumulative_window = day_window.rowsBetween(Window.unboundedPreceding, 0)
    daily_counts = (
        union_all(
            first_days,
            trips.select(
                "applicant_id", to_date("local_start").alias("day"), "sk_journey"
            ),
        )
        .groupBy("applicant_id", "day")
        .agg(F.count("sk_journey").alias("trips"), F.max("last_day").alias("last_day"))
        .select(
            "applicant_id",
            "day",
            "trips",
            F.sum("trips").over(cumulative_window).alias("trips_so_far"),
            F.max("last_day").over(cumulative_window).alias("shown_until"),
            F.date_sub(F.lead("day").over(day_window), 1).alias("idle_until"),
        )
    )
    return (
        daily_counts.where("day <= shown_until")
        .withColumn(
            "progress_date",
            F.explode(F.sequence("day", F.least("idle_until", "shown_until"))),
        )
        .withColumn("trips_that_day", F.expr("if(progress_date = day, trips, 0L)"))
        .select("applicant_id", "progress_date", "trips_that_day", "trips_so_far")
    )
