"""Predict whether an applicant will reach their target from their first days of activity."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vouchline.functions import rules
from vouchline.functions.choices import first_matching_label
from vouchline.functions.clock import to_date, seconds_between
from vouchline.models.logistic import train_and_score
from vouchline.operators import progress
from vouchline.operators.enrollment import ENROLLMENT_ORDER
from vouchline.operators.relational import first_per_key, flag_members
from vouchline.operators.trips import (
    join_drivers,
    flag_completed,
    join_regions,
    local_start,
    strange_trips,
)
from vouchline.plans.store import ProgramStore
from vouchline.settings import DEFAULT_RUN, Run, Version
from vouchline.sources.scratch import materialize
from vouchline.sources.tables import Source, Tables

EARLY_DAYS = 3
HOLDOUT_PERIOD = timedelta(weeks=3)

FEATURES = {
    "log_valid_trips": "log1p(valid_trips)",
    "no_valid_trip": "valid_trips = 0",
    "share_of_target": "least(valid_trips / greatest(conditions_required_do, 1), 1)",
    "target_reached": "valid_trips >= conditions_required_do",
    "last_active_day": "greatest(last_active_day, 0)",
    "log_suspicious_trips": "log1p(suspicious_trips)",
    "log_failed_trips": "log1p(failed_trips)",
    "log_target": "log1p(greatest(conditions_required_do, 0))",
    "log_weeks": "log1p(greatest(conditions_week_num, 0))",
}


def examples(tables: Tables, run: Run) -> DataFrame:
    """Build one row per applicant with their enrollment terms, early activity, ``split`` and ``label``.

    Deadlines more than three weeks old go to the training set and newer ones to the test set. Deadlines within the
    lookback window or in the future are marked ``open``, since their counts may not be final.
    """
    valid_participants = tables.participants.dropna(
        subset=["first_do_local_dttm", "dateline_dttm", "conditions_required_do"]
    )
    deadline = to_date("dateline_dttm")
    split = first_matching_label(
        {
            "train": deadline < run.today - HOLDOUT_PERIOD,
            "test": deadline < run.lookback_start,
        },
        otherwise="open",
    )
    applicants = first_per_key(
        valid_participants, "applicant_id", ENROLLMENT_ORDER
    ).select(
        "applicant_id",
        "first_do_local_dttm",
        "conditions_required_do",
        "conditions_week_num",
        split.alias("split"),
        F.when(split != "open", rules.met_target()).alias("label"),
    )
    activity = _early_activity(
        tables, applicants.select("applicant_id", "first_do_local_dttm")
    )
    return applicants.join(activity, "applicant_id", "left").fillna(0)


def achievement_model(
    spark: SparkSession,
    source: Source,
    run: Run = DEFAULT_RUN,
    store_dir: str | None = None,
) -> DataFrame:
    """Predict each applicant's probability of reaching their target, for targeting reminders and forecasting cost."""
    examples_df = materialize(
        examples(Tables(spark, source, *progress.INPUTS[Version.V2]), run)
    )
    scored_df = train_and_score(
        examples_df, FEATURES, ProgramStore(spark, store_dir), "achievement_model"
    )
    return scored_df.select("applicant_id", "split", "label", "probability")


def _early_activity(tables: Tables, start_times: DataFrame) -> DataFrame:
    # UTC offsets are under a day, so this cheap prefilter safely skips time zone conversion for much later trips.
    within_cutoff = to_date("tm_start_utc_at") <= F.date_add(
        to_date("first_do_local_dttm"), EARLY_DAYS + 1
    )
    candidate_trips = join_drivers(tables.trips, tables.drivers, start_times).where(
        within_cutoff
    )
    trips = flag_completed(
        join_regions(candidate_trips, tables.regions), tables.end_states
    )
    day_no = F.floor(
        seconds_between("first_do_local_dttm", local_start())
        / timedelta(days=1).total_seconds()
    )
    early_trips = trips.withColumn("day_no", day_no).where(F.col("day_no") < EARLY_DAYS)
    return (
        flag_members(
            early_trips, strange_trips(tables.trip_totals), "sk_journey", "is_strange"
        )
        .groupBy("applicant_id", "sk_journey")
        .agg(
            F.bool_or("is_completed").alias("is_completed"),
            F.bool_or(F.col("is_strange") | rules.has_short_trip_alert()).alias(
                "is_suspicious"
            ),
            F.min("day_no").alias("day_no"),
        )
        .groupBy("applicant_id")
        .agg(
            F.expr("count_if(is_completed AND NOT is_suspicious) AS valid_trips"),
            F.expr("count_if(is_completed AND is_suspicious) AS suspicious_trips"),
            F.expr("count_if(NOT is_completed) AS failed_trips"),
            F.max("day_no").alias("last_active_day"),
        )
    )
