"""Classifier that predicts abnormal pricing (``is_strange``) for completed trips from trip data alone."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vouchline.functions import rules
from vouchline.functions.choices import first_matching_label
from vouchline.functions.clock import to_date
from vouchline.models.logistic import train_and_score
from vouchline.operators.dimensions import hot_keys
from vouchline.operators.relational import lookup_join
from vouchline.operators.sequences import time_block, with_gaps
from vouchline.operators.trips import completed, aggregate_pricing_flags
from vouchline.plans.store import ProgramStore
from vouchline.settings import DEFAULT_RUN, Run
from vouchline.sources.scratch import materialize
from vouchline.sources.tables import Source, Tables

HOLDOUT_PERIOD = timedelta(weeks=3)

# All features are low-cardinality, so any number of trips aggregates to a few thousand weighted examples. Short gaps
# carry no signal on shared fleet accounts, which are detected by having more daily trips than one person can drive.
FEATURES = {
    "alerted": "is_alerted",
    "follows_closely": "(gap_before <= 300 AND trips_a_day <= 50) IS TRUE",
    "followed_closely": "(gap_after <= 300 AND trips_a_day <= 50) IS TRUE",
    "shared_account": "trips_a_day > 50",
    "alert_share_of_other_trips": "round((alerted_trips - int(is_alerted)) / (driver_trips + 1), 1)",
    "log_driver_trips": "floor(log2(driver_trips))",
}


def examples(tables: Tables, run: Run) -> DataFrame:
    """Build one row per completed trip with gaps to adjacent trips, driver statistics, ``split`` and ``label``."""
    # Give each trip with a null driver its own account key, so they are not grouped as one high-volume driver.
    account = F.expr("coalesce(min(fk_driver_id), xxhash64(sk_journey)) AS account")
    trips = materialize(
        completed(tables.trips, tables.end_states)
        .where("tm_start_utc_at IS NOT NULL")
        .groupBy("sk_journey")
        .agg(
            account,
            F.min("tm_start_utc_at").alias("start"),
            F.bool_or(rules.has_short_trip_alert()).alias("is_alerted"),
        )
    )
    account_stats = trips.groupBy("account").agg(
        F.count("*").alias("driver_trips"),
        F.count_if("is_alerted").alias("alerted_trips"),
        F.expr(
            "count(*) / (date_diff(date(max(start)), date(min(start))) + 1) AS trips_a_day"
        ),
    )
    time_bucket = F.when(
        F.col("account").isin(hot_keys(trips, "account")), time_block("start")
    ).otherwise(0)
    split_conditions = {
        "open": "label IS NULL",
        "train": to_date("start") < run.today - HOLDOUT_PERIOD,
    }
    return (
        lookup_join(
            with_gaps(trips, "account", "start", "sk_journey", time_bucket),
            account_stats,
            "account",
        )
        .join(
            aggregate_pricing_flags(tables.trip_totals).withColumnRenamed(
                "is_strange", "label"
            ),
            "sk_journey",
            "left",
        )
        .withColumn("split", first_matching_label(split_conditions, otherwise="test"))
        .drop("account", "start")
    )


def suspicious_trip_model(
    spark: SparkSession,
    source: Source,
    run: Run = DEFAULT_RUN,
    store_dir: str | None = None,
) -> DataFrame:
    """Score each completed trip's probability of abnormal pricing, to assess trips with missing or late prices."""
    dataset = materialize(
        examples(Tables(spark, source, "trips", "trip_totals", "end_states"), run)
    )
    scored = train_and_score(
        dataset, FEATURES, ProgramStore(spark, store_dir), "suspicious_trip_model"
    )
    return scored.select("sk_journey", "split", "label", "probability")
