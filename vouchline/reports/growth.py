"""Growth reports on referrals, conversion, retention and program cost."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vouchline.functions import rules
from vouchline.functions.choices import min_by_sort_key
from vouchline.functions.clock import to_date, week_start
from vouchline.operators import progress
from vouchline.operators.bonuses import program_payments
from vouchline.operators.relational import first_per_key, flag_members, top_per_key
from vouchline.operators.trips import (
    completed,
    distinct_trips_per_group,
    join_drivers,
    driver_keys,
    valid_trips,
)
from vouchline.settings import DEFAULT_RUN, Run, Version
from vouchline.sources.tables import Source, Tables

ACTIVITY_TABLES = ("participants", "trips", "drivers", "end_states")


def get_top_referrers(
    spark: SparkSession, source: Source, top_n: int = 10
) -> DataFrame:
    """Return the top referrers per region, ranked by referrals that met their target, then by total referrals."""
    referrer_stats = (
        Tables(spark, source)
        .participants.groupBy(
            F.col("first_do_region_id").alias("region_id"),
            "godfather_id",
            "applicant_id",
        )
        .agg(F.bool_or(rules.met_target()).alias("met_target"))
        .groupBy("region_id", "godfather_id")
        .agg(
            F.count("*").alias("referrals"), F.count_if("met_target").alias("successes")
        )
    )
    ranked = top_per_key(
        referrer_stats,
        "region_id",
        [F.desc("successes"), F.desc("referrals"), "godfather_id"],
        top_n,
    )
    return ranked.select("region_id", "place", "godfather_id", "referrals", "successes")


def compute_cohort_conversion(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the conversion funnel (enrolled, driving, target met, paid) per region and enrollment week."""
    funnel_stages = {
        "driving": F.col("do_num") > 0,
        "met_target": rules.met_target(),
        "paid": rules.is_marked_paid(),
    }
    return (
        Tables(spark, source)
        .participants.groupBy("applicant_id")
        .agg(
            *min_by_sort_key("created_at_utc", "first_do_region_id"),
            *(
                F.bool_or(condition).alias(name)
                for name, condition in funnel_stages.items()
            ),
        )
        .groupBy(
            F.col("first_do_region_id").alias("region_id"),
            week_start("created_at_utc").alias("cohort_week"),
        )
        .agg(
            F.count("*").alias("enrolled"),
            *(F.count_if(name).alias(name) for name in funnel_stages),
        )
        .withColumn("conversion", F.expr("met_target / enrolled"))
    )


def compute_target_sensitivity(
    spark: SparkSession,
    source: Source,
    run: Run = DEFAULT_RUN,
    week_limits: Sequence[int] = (1, 2, 3, 4),
    trip_targets: Sequence[int] = (5, 10, 15, 20, 30),
) -> DataFrame:
    """Count past applicants per region who would have succeeded under alternative time limits and trip targets.

    Only applicants whose simulated deadline fell before yesterday are included, so that their trip data is complete
    in every time zone.
    """
    tables = Tables(spark, source, *progress.INPUTS[Version.V2])
    start_columns = ["first_do_local_dttm", "first_do_region_id"]
    started = tables.participants.where("first_do_local_dttm IS NOT NULL").select(
        "applicant_id", *start_columns
    )
    applicants = first_per_key(started, "applicant_id", start_columns)
    count_exprs = [
        F.count_if(F.col("local_start") < rules.deadline(F.lit(weeks), run))
        for weeks in week_limits
    ]
    max_deadline = rules.deadline(F.lit(max(week_limits)), run)
    trips = valid_trips(
        tables, applicants.drop("first_do_region_id"), before=max_deadline
    )
    trip_counts = trips.groupBy("applicant_id").agg(
        F.array(*count_exprs).alias("trips")
    )
    return (
        applicants.join(trip_counts, "applicant_id", "left")
        .select(
            "*", F.posexplode(F.lit(list(week_limits))).alias("trial", "week_limit")
        )
        .where(to_date(rules.deadline(F.col("week_limit"), run)) < run.yesterday)
        .withColumn("trip_target", F.explode(F.lit(list(trip_targets))))
        .groupBy(
            F.col("first_do_region_id").alias("region_id"), "week_limit", "trip_target"
        )
        .agg(
            F.count("*").alias("applicants"),
            F.expr("count_if(coalesce(trips[trial], 0) >= trip_target) AS achievers"),
        )
    )


def compute_driver_retention(spark: SparkSession, source: Source) -> DataFrame:
    """Compute weekly retention of referred and non-referred drivers, cohorted by week of first completed trip."""
    tables = Tables(spark, source, *ACTIVITY_TABLES)
    completed_trips = completed(tables.trips, tables.end_states).where(
        "dt_start_local_at IS NOT NULL"
    )
    active_weeks = completed_trips.select(
        "fk_driver_id", week_start("dt_start_local_at").alias("week")
    ).distinct()
    drivers = flag_members(
        driver_keys(tables.drivers), tables.participants, "applicant_id", "referred"
    )
    driver_weeks = (
        active_weeks.join(drivers, "fk_driver_id")
        .select("applicant_id", "referred", "week")
        .distinct()
        .withColumn(
            "cohort_week", F.min("week").over(Window.partitionBy("applicant_id"))
        )
    )
    # Every driver is active in their first week, so the maximum weekly active count equals the cohort size.
    cohort_size = F.max("active_drivers").over(
        Window.partitionBy("cohort_week", "referred")
    )
    return (
        driver_weeks.groupBy(
            "cohort_week",
            "referred",
            F.expr("int(date_diff(week, cohort_week) DIV 7) AS week_no"),
        )
        .agg(F.count("*").alias("active_drivers"))
        .select(
            "cohort_week",
            "referred",
            "week_no",
            cohort_size.alias("cohort_size"),
            "active_drivers",
        )
        .withColumn("retention", F.expr("active_drivers / cohort_size"))
    )


def compare_activity_around_deadline(
    spark: SparkSession, source: Source, run: Run = DEFAULT_RUN, days: int = 7
) -> DataFrame:
    """Compare referred drivers' trip counts just before and after the deadline to measure post-incentive churn."""
    tables = Tables(spark, source, *ACTIVITY_TABLES)
    latest = first_per_key(
        tables.participants,
        "applicant_id",
        [F.desc("dateline_dttm"), "first_do_region_id"],
    )
    expired = latest.select(
        "applicant_id", "first_do_region_id", to_date("dateline_dttm").alias("last_day")
    ).where(F.col("last_day") <= run.yesterday - timedelta(days=days))
    trip_counts = (
        join_drivers(
            completed(tables.trips, tables.end_states),
            tables.drivers,
            expired.drop("first_do_region_id"),
        )
        .where(F.abs(F.date_diff("dt_start_local_at", "last_day")).between(1, days))
        .selectExpr(
            "applicant_id", "sk_journey", "dt_start_local_at > last_day AS is_after"
        )
        .distinct()
        .groupBy("applicant_id")
        .agg(
            F.expr("count_if(NOT is_after) AS before"),
            F.expr("count_if(is_after) AS after"),
        )
    )
    return (
        flag_members(
            expired,
            tables.participants.where(rules.is_marked_paid()),
            "applicant_id",
            "paid",
        )
        .join(trip_counts, "applicant_id", "left")
        .groupBy(F.col("first_do_region_id").alias("region_id"), "paid")
        .agg(
            F.count("*").alias("applicants"),
            F.zeroifnull(F.sum("before")).alias("trips_before"),
            F.zeroifnull(F.sum("after")).alias("trips_after"),
            F.expr("count_if(before > 0 AND after = 0) AS quitters"),
        )
    )


def compute_cost_per_trip(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each region's bonus spend per recruited driver and per trip completed by those drivers."""
    tables = Tables(spark, source, "bonus_requests", *ACTIVITY_TABLES)
    recruits = tables.participants.selectExpr(
        "first_do_region_id AS region_id", "applicant_id"
    ).distinct()
    return (
        program_payments(tables.bonus_requests)
        .groupBy("region_id", "currency", "currency_factor")
        .agg(F.sum("amount").alias("spent"))
        .join(
            recruits.groupBy("region_id").agg(F.count("*").alias("recruits")),
            "region_id",
            "left",
        )
        .join(
            distinct_trips_per_group(tables, recruits, "region_id").drop(
                "strange_trips"
            ),
            "region_id",
            "left",
        )
        .fillna(0, ["spent", "recruits", "completed_trips"])
        .selectExpr(
            "*",
            "try_divide(spent, recruits) AS spent_per_recruit",
            "try_divide(spent, completed_trips) AS spent_per_trip",
        )
    )
