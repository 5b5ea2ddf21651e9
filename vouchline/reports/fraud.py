"""Fraud reports that detect trips faked to reach a referral target."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vouchline.functions import rules
from vouchline.operators.enrollment import enrolled_ids
from vouchline.operators.relational import estimate_partition_count
from vouchline.operators.sequences import aggregate_sessions
from vouchline.operators.trips import (
    completed,
    distinct_trips_per_group,
    join_drivers,
    flag_strange,
    join_regions,
)
from vouchline.sources.tables import Source, Tables

MAX_BURST_GAP = timedelta(minutes=5)
MIN_BURST_TRIPS = 3


def compare_suspicious_trip_rules(spark: SparkSession, source: Source) -> DataFrame:
    """Measure the overlap between short-trip alerts and pricing anomalies on completed trips, per region."""
    tables = Tables(spark, source, "trips", "trip_totals", "end_states", "regions")
    trips = join_regions(completed(tables.trips, tables.end_states), tables.regions)
    flagged_trips = trips.select(
        "region_id", "sk_journey", rules.has_short_trip_alert().alias("alerted")
    )
    return (
        flag_strange(
            flagged_trips, tables.trip_totals, estimate_partition_count(tables.trips)
        )
        .groupBy("region_id", "sk_journey")
        .agg(
            F.bool_or("alerted").alias("alerted"),
            F.bool_or("is_strange").alias("strange"),
        )
        .groupBy("region_id")
        .agg(
            F.count("*").alias("completed_trips"),
            F.expr("count_if(alerted AND strange) AS both_rules"),
            F.expr("count_if(alerted AND NOT strange) AS alerts_only"),
            F.expr("count_if(strange AND NOT alerted) AS pricing_only"),
            F.expr("count_if(NOT (alerted OR strange)) AS neither_rule"),
        )
        .withColumn(
            "agreement",
            F.expr("try_divide(both_rules, completed_trips - neither_rule)"),
        )
    )


def get_participant_trips(tables: Tables) -> DataFrame:
    """Return deduplicated completed trips of anyone ever enrolled, with the earliest ``start`` and ``alerted`` flag."""
    completed_trips = completed(tables.trips, tables.end_states).where(
        "tm_start_utc_at IS NOT NULL"
    )
    flagged_trips = completed_trips.withColumn("alerted", rules.has_short_trip_alert())
    return (
        join_drivers(flagged_trips, tables.drivers, enrolled_ids(tables.participants))
        .groupBy("applicant_id", "sk_journey")
        .agg(
            F.min("tm_start_utc_at").alias("start"),
            F.bool_or("alerted").alias("alerted"),
        )
    )


def detect_trip_bursts(
    spark: SparkSession,
    source: Source,
    max_gap: timedelta = MAX_BURST_GAP,
    min_trips: int = MIN_BURST_TRIPS,
) -> DataFrame:
    """Find bursts of completed trips that a participant started minutes apart, which is rare for real rides."""
    trips = get_participant_trips(
        Tables(spark, source, "participants", "drivers", "trips", "end_states")
    )
    sum_columns = {
        "trip_count": F.lit(1),
        "alerted_trips": F.col("alerted").cast("int"),
    }
    return aggregate_sessions(
        trips, "applicant_id", "start", max_gap, **sum_columns
    ).where(F.col("trip_count") >= min_trips)


def detect_suspicious_referrers(
    spark: SparkSession, source: Source, z_threshold: float = 3.0, min_recruits: int = 2
) -> DataFrame:
    """Z-test the pricing anomaly rate of each referrer's recruits against the rate across all recruits' trips."""
    tables = Tables(
        spark, source, "participants", "drivers", "trips", "end_states", "trip_totals"
    )
    referrals = tables.participants.select("godfather_id", "applicant_id").distinct()
    trip_counts = distinct_trips_per_group(
        tables, referrals, "godfather_id", with_pricing=True
    )
    recruit_counts = referrals.groupBy("godfather_id").agg(
        F.count("*").alias("recruits")
    )
    referrers = recruit_counts.join(trip_counts, "godfather_id", "left").fillna(0)
    baseline_rate = trip_counts.selectExpr(
        "try_divide(sum(strange_trips), sum(completed_trips))"
    ).scalar()
    return (
        referrers.withColumn("p", baseline_rate)
        .selectExpr(
            *referrers.columns,
            "try_divide(strange_trips, completed_trips) AS strange_share",
            "try_divide(strange_trips - completed_trips * p, sqrt(completed_trips * p * (1 - p))) AS z_score",
        )
        .withColumn(
            "flagged",
            (
                (F.col("recruits") >= min_recruits) & (F.col("z_score") > z_threshold)
            ).eqNullSafe(True),
        )
    )
