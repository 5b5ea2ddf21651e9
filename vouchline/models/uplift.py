"""Uplift model for the effect of changing a region's bonus or target on recruit counts and their trips.

Regions change their terms on different days, which makes the history a natural experiment. A Poisson regression with
region and day fixed effects is fitted on the full history, controlling for both region size and shared time trends.
The estimate is causal provided that terms were not changed in anticipation of a local shift in the outcomes.
"""

from datetime import timedelta
from itertools import product

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from vouchline.functions.choices import first_matching_label
from vouchline.functions.clock import to_date
from vouchline.models.poisson import FitResult, fit_panel
from vouchline.operators.bonuses import program_payments
from vouchline.operators.relational import first_per_key, top_per_key
from vouchline.operators.terms import TERM_COLUMNS
from vouchline.operators.trips import completed, join_drivers
from vouchline.plans.store import ProgramStore
from vouchline.settings import DEFAULT_RUN, Run
from vouchline.sources.literals import create_local_df
from vouchline.sources.schemas import DOUBLE, PARTICIPANTS_SCHEMA, STRING, schema
from vouchline.sources.scratch import materialize
from vouchline.sources.tables import Source, Tables

FOLLOW_UP_DAYS = 14
OUTCOMES = ("recruits", "trips")
GAINS = ("recruit_gain", "trip_gain", "assured_trip_gain")
TREATMENTS = ("bonus", "target")
BONUS_FACTORS = (1.0, 0.75, 1.25)
TARGET_FACTORS = (1.0, 0.8, 1.2)
# A change is recommended only if its trip uplift stays positive after subtracting this many standard errors.
CONFIDENCE_Z_SCORE = 1.645

# One row per outcome: its elasticity for each treatment (null if unknown) and their row-major covariance matrix.
UPLIFT_MODEL_SCHEMA = schema(
    outcome=STRING, elasticities=ArrayType(DOUBLE), covariance=ArrayType(DOUBLE)
)


def daily_recruiting(tables: Tables, run: Run) -> DataFrame:
    """Count new recruits, their follow-up period trips and how many would meet each target, per region and day."""
    cutoff_date = run.today - timedelta(days=FOLLOW_UP_DAYS)
    recruits = (
        first_per_key(
            tables.participants,
            "applicant_id",
            ["first_do_local_dttm", *PARTICIPANTS_SCHEMA.names],
        )
        .withColumns(
            {
                "region_id": F.col("first_do_region_id"),
                "day": to_date("first_do_local_dttm"),
            }
        )
        .where(F.col("day") <= cutoff_date)
    )
    trip_counts = (
        join_drivers(
            completed(tables.trips, tables.end_states),
            tables.drivers,
            recruits.select("applicant_id", "day"),
        )
        .where(F.date_diff("dt_start_local_at", "day").between(0, FOLLOW_UP_DAYS - 1))
        .groupBy("applicant_id")
        .agg(F.count_distinct("sk_journey").alias("trips"))
    )
    achievers = [
        F.count_if(F.col("do_num") >= F.round(F.col("conditions_required_do") * factor))
        for factor in TARGET_FACTORS
    ]
    return (
        recruits.join(trip_counts, "applicant_id", "left")
        .groupBy("region_id", "day")
        .agg(
            F.count("*").alias("recruits"),
            F.sum("trips").alias("trips"),
            F.array(*achievers).alias("achievers"),
        )
    )


def build_panel(recruiting: DataFrame, region_config: DataFrame) -> DataFrame:
    """Build a region-day panel of valid terms and zero-filled outcomes for every day with a recruit in any region."""
    days = recruiting.agg(F.collect_set("day")).scalar()
    terms = (
        _with_treatments(region_config)
        .withColumn("days", days)
        .withColumn("day", F.explode("days"))
    )
    active_terms = first_per_key(
        terms.where(to_date("created_at") < F.col("day")),
        ["region_id", "day"],
        _newest_first(),
    )
    return (
        active_terms.where("bonus > 0 AND target > 0")
        .join(recruiting, ["region_id", "day"], "left")
        .select(
            "region_id",
            "day",
            *TREATMENTS,
            *(F.zeroifnull(name).alias(name) for name in OUTCOMES),
        )
    )


def fit(panel: DataFrame) -> dict[str, FitResult]:
    """Fit each outcome's elasticities. Collects the ``build_panel`` output, which is bounded by regions x days."""
    table = panel.toArrow()
    region_idx, day_idx = (
        np.unique(table[name].to_numpy(), return_inverse=True)[1]
        for name in ("region_id", "day")
    )

    def to_matrix(values: np.ndarray | bool) -> np.ndarray:
        matrix = np.zeros((region_idx.max(initial=0) + 1, day_idx.max(initial=0) + 1))
        matrix[region_idx, day_idx] = values
        return matrix

    log_treatments = np.stack(
        [to_matrix(np.log(table[name].to_numpy())) for name in TREATMENTS]
    )
    return {
        name: fit_panel(
            to_matrix(table[name].to_numpy()), log_treatments, to_matrix(True) > 0
        )
        for name in OUTCOMES
    }


def bonus_uplift(
    spark: SparkSession,
    source: Source,
    run: Run = DEFAULT_RUN,
    store_dir: str | None = None,
    cost_leeway: float = 0.1,
) -> DataFrame:
    """Estimate incremental weekly recruits, trips and spend for nine scenarios based on each region's current terms.

    ``is_recommended`` marks the scenario with the highest ``assured_extra_trips`` among those that raise the cost
    per trip by at most the fraction ``cost_leeway``. Without a significant uplift, the current terms are recommended.

    Every region with terms is included. If no estimate is possible, the estimates are null and ``reason`` is
    ``no_usable_terms`` (as of today), ``no_recruits`` (to date) or ``effect_unknown`` (too little variation in terms).
    """
    tables = Tables(
        spark,
        source,
        "region_config",
        "participants",
        "trips",
        "drivers",
        "end_states",
        "bonus_requests",
    )
    recruiting = materialize(daily_recruiting(tables, run))
    model = fit(build_panel(recruiting, tables.region_config))
    model_df = create_local_df(
        spark,
        [(outcome, *result) for outcome, result in model.items()],
        UPLIFT_MODEL_SCHEMA,
    )
    ProgramStore(spark, store_dir).publish("uplift_model", model_df)
    reason_conditions = {
        "no_usable_terms": "(is_in_force AND bonus > 0 AND target > 0) IS NOT TRUE",
        "no_recruits": "weekly_recruits IS NULL",
        "effect_unknown": "recruit_gain IS NULL OR trip_gain IS NULL",
    }
    scenarios = [
        _predict_gains(model, *factors)
        for factors in product(BONUS_FACTORS, TARGET_FACTORS)
    ]
    estimates = (
        _regional_baseline(tables, recruiting, run)
        .select("*", F.inline(F.array(*scenarios)))
        .withColumn("reason", first_matching_label(reason_conditions))
        .withColumns({gain: F.when(F.isnull("reason"), F.col(gain)) for gain in GAINS})
        .withColumn(
            "spend_gain",
            F.expr(
                "(1 + recruit_gain) * bonus_factor * (achievers[target_no] + 1) / (achievers[0] + 1) - 1"
            ),
        )
        .selectExpr(
            "region_id",
            "currency",
            "bonus_factor",
            "target_factor",
            "bigint(round(amount_granted_godfather * bonus_factor)) AS amount_granted_godfather",
            "bigint(round(amount_granted_applicant * bonus_factor)) AS amount_granted_applicant",
            "bigint(round(target * target_factor)) AS required_do_num",
            "weekly_recruits * recruit_gain AS extra_recruits",
            "weekly_trips * trip_gain AS extra_trips",
            "weekly_trips * assured_trip_gain AS assured_extra_trips",
            "weekly_spend * spend_gain AS extra_spend",
            "try_divide(1 + spend_gain, 1 + trip_gain) - 1 AS cost_per_trip_change",
            "reason",
        )
    )
    change_magnitude = F.expr("abs(bonus_factor - 1) + abs(target_factor - 1)")
    within_budget_first = F.asc_nulls_last(F.col("cost_per_trip_change") > cost_leeway)
    order_by = [
        within_budget_first,
        F.desc("assured_extra_trips"),
        change_magnitude,
        "bonus_factor",
        "target_factor",
    ]
    ranked = top_per_key(estimates, "region_id", order_by, len(scenarios))
    return ranked.withColumn("is_recommended", F.col("place") == 1).drop("place")


def _with_treatments(region_config: DataFrame) -> DataFrame:
    bonus = "bigint(greatest(amount_granted_godfather, 0)) + greatest(amount_granted_applicant, 0)"
    return region_config.selectExpr(
        "*", f"{bonus} AS bonus", "required_do_num AS target"
    )


def _newest_first() -> list:
    return [F.desc("created_at"), *TERM_COLUMNS]


def _predict_gains(
    model: dict[str, FitResult], bonus_factor: float, target_factor: float
) -> Column:
    """Predict the relative ``GAINS`` from scaling the bonus and target. Gains that cannot be estimated are null."""
    log_change = np.log([bonus_factor, target_factor])
    changed = log_change != 0
    recruit_effect, trip_effect = (
        log_change[changed] @ np.array(model[name].coefficients, float)[changed]
        for name in OUTCOMES
    )
    std_error = np.sqrt(
        max(
            log_change
            @ np.reshape(model["trips"].covariance, (len(TREATMENTS), -1))
            @ log_change,
            0,
        )
    )
    raw_gains = np.expm1(
        [recruit_effect, trip_effect, trip_effect - CONFIDENCE_Z_SCORE * std_error]
    )
    gains = np.where(np.isfinite(raw_gains), raw_gains, None).tolist()
    fields = {
        "bonus_factor": bonus_factor,
        "target_factor": target_factor,
        **dict(zip(GAINS, gains, strict=True)),
    }
    target_index = F.lit(TARGET_FACTORS.index(target_factor)).alias("target_no")
    return F.struct(
        *(F.lit(value).cast("double").alias(name) for name, value in fields.items()),
        target_index,
    )


def _regional_baseline(tables: Tables, recruiting: DataFrame, run: Run) -> DataFrame:
    """Return each region's current terms, average weekly recruiting and four-week average of weekly spend."""
    terms = _with_treatments(tables.region_config).withColumn(
        "is_in_force", to_date("created_at") <= run.today
    )
    n_weeks = recruiting.agg(F.count_distinct("day") / 7).scalar()
    achievers = F.array(
        *(
            F.zeroifnull(F.sum(F.col("achievers")[index]))
            for index in range(len(TARGET_FACTORS))
        )
    )
    sums = [F.zeroifnull(F.sum(outcome)).alias(outcome) for outcome in OUTCOMES]
    recent_payments = program_payments(tables.bonus_requests).where(
        to_date("created_at_utc") > run.today - timedelta(weeks=4)
    )
    weekly_spend = recent_payments.groupBy("region_id", "currency").agg(
        (F.sum("amount") / 4).alias("weekly_spend")
    )
    return (
        first_per_key(terms, "region_id", [F.desc("is_in_force"), *_newest_first()])
        .join(
            recruiting.groupBy("region_id").agg(*sums, achievers.alias("achievers")),
            "region_id",
            "left",
        )
        .withColumns(
            {
                f"weekly_{outcome}": F.try_divide(outcome, n_weeks)
                for outcome in OUTCOMES
            }
        )
        .join(weekly_spend, ["region_id", "currency"], "left")
        .fillna(0, "weekly_spend")
    )
