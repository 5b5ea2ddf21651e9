"""Anomaly scoring that ranks referrers by their recruits' behavior, for fraud review.

There are no confirmed fraud labels, so the model is unsupervised: it fits the mean and covariance of a few risk
indicators. A referrer's score is the Mahalanobis distance computed from above-mean deviations only. This avoids
double-counting correlated indicators, such as alerts and abnormal pricing.
"""

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from vouchline.functions import rules
from vouchline.operators import ancestry
from vouchline.operators.bonuses import program_payments
from vouchline.operators.relational import flag_members, lookup_join
from vouchline.operators.sequences import aggregate_sessions
from vouchline.operators.trips import strange_trips
from vouchline.plans.store import ProgramStore
from vouchline.reports.fraud import (
    MAX_BURST_GAP,
    MIN_BURST_TRIPS,
    get_participant_trips,
)
from vouchline.reports.network import (
    group_accounts_by_email,
    get_referral_parents,
    find_referrals_within_groups,
)
from vouchline.session import run_concurrently
from vouchline.sources.literals import create_local_df
from vouchline.sources.schemas import DOUBLE, STRING, schema
from vouchline.sources.scratch import materialize, materialize_with_metrics
from vouchline.sources.tables import Source, Tables

# Maps each risk indicator to its (numerator, denominator) count columns.
RISK_INDICATORS = {
    "burst_share": ("burst_trips", "trips"),
    "alert_share": ("alerted_trips", "trips"),
    "strange_share": ("strange_trips", "trips"),
    "drop_out_share": ("drop_outs", "recruits"),
    "linked_share": ("linked_recruits", "recruits"),
    "ring_share": ("ring_recruits", "recruits"),
}
# Pseudo-counts for smoothing towards the global rate, so a single unusual trip or recruit does not flag a referrer.
PRIOR_WEIGHT = {"trips": 20, "recruits": 3}
# A recruit counts as a dropout if they met the target and drove at most this many additional trips.
DROP_OUT_MARGIN = 1
# Added to each indicator's variance so that a very rare indicator cannot dominate the score.
VARIANCE_FLOOR = 0.02**2
DECIMALS = 6

ANOMALY_MODEL_SCHEMA = schema(
    sign=STRING, mean=DOUBLE, spread=DOUBLE, precision=ArrayType(DOUBLE)
)


def recruit_activity(tables: Tables) -> DataFrame:
    """Count each applicant's completed trips: total, in bursts, with alerts and with abnormal pricing."""
    trips = flag_members(
        get_participant_trips(tables),
        strange_trips(tables.trip_totals),
        "sk_journey",
        "strange",
    )
    sums = {
        "trips": F.lit(1),
        "alerted_trips": F.col("alerted").cast("int"),
        "strange_trips": F.col("strange").cast("int"),
    }
    burst_trips = F.sum(
        F.when(F.col("trips") >= MIN_BURST_TRIPS, F.col("trips"))
    ).alias("burst_trips")
    sessions = aggregate_sessions(trips, "applicant_id", "start", MAX_BURST_GAP, **sums)
    return sessions.groupBy("applicant_id").agg(
        burst_trips, *(F.sum(name).alias(name) for name in sums)
    )


def referrer_counts(tables: Tables) -> DataFrame:
    """Aggregate the risk indicator counts and the number of bonuses paid to date for each referrer."""
    participants = tables.participants
    activity, email_groups, cycle_nodes = run_concurrently(
        tables.spark,
        lambda: materialize(recruit_activity(tables)),
        lambda: group_accounts_by_email(tables.users),
        lambda: ancestry.find_cycles(
            ancestry.trace_ancestors(get_referral_parents(participants))
        ).selectExpr("node AS applicant_id"),
    )
    referral_keys = ["godfather_id", "applicant_id"]
    referrals = participants.groupBy(*referral_keys).agg(
        F.max(F.when(rules.met_target(), F.col("conditions_required_do"))).alias("met")
    )
    referrals = flag_members(
        referrals,
        find_referrals_within_groups(participants, email_groups),
        referral_keys,
        "is_linked",
    )
    referrals = flag_members(referrals, cycle_nodes, "applicant_id", "is_in_ring")
    payments_by_referrer = program_payments(tables.bonus_requests).groupBy(
        F.col("driver_id").alias("godfather_id")
    )
    return (
        referrals.join(activity, "applicant_id", "left")
        .groupBy("godfather_id")
        .agg(
            F.count("*").alias("recruits"),
            F.count_if("is_linked").alias("linked_recruits"),
            F.count_if("is_in_ring").alias("ring_recruits"),
            F.count_if(F.expr("trips - strange_trips - met") <= DROP_OUT_MARGIN).alias(
                "drop_outs"
            ),
            *(
                F.sum(name).alias(name)
                for name in ("trips", "burst_trips", "alerted_trips", "strange_trips")
            ),
        )
        .join(
            payments_by_referrer.agg(F.count("*").alias("bonuses_paid")),
            "godfather_id",
            "left",
        )
        .fillna(0)
    )


def add_risk_indicators(counts: DataFrame) -> DataFrame:
    """Add each risk indicator as a rate, smoothed towards the global rate for referrers with few observations."""
    global_rate_exprs = {
        name: F.expr(f"coalesce(try_divide(sum({num}), sum({denom})), 0)")
        for name, (num, denom) in RISK_INDICATORS.items()
    }
    counts, global_rates = materialize_with_metrics(counts, **global_rate_exprs)
    smoothed_rates = {
        name: (F.col(num) + PRIOR_WEIGHT[denom] * global_rates[name])
        / (F.col(denom) + PRIOR_WEIGHT[denom])
        for name, (num, denom) in RISK_INDICATORS.items()
    }
    return counts.withColumns(smoothed_rates)


def fit(indicators: DataFrame) -> DataFrame:
    """Return one row per indicator with its mean, standard deviation and row of the inverse covariance matrix."""
    covariance_sql = ", ".join(
        f"coalesce(covar_pop({a}, {b}), 0)"
        for a in RISK_INDICATORS
        for b in RISK_INDICATORS
    )
    mean_sql = ", ".join(f"coalesce(avg({name}), 0)" for name in RISK_INDICATORS)
    means, covariances = indicators.selectExpr(
        f"array({mean_sql})", f"array({covariance_sql})"
    ).first()
    covariance = np.reshape(
        covariances, (len(RISK_INDICATORS), -1)
    ) + VARIANCE_FLOOR * np.eye(len(RISK_INDICATORS))
    columns = (
        np.round(stat, DECIMALS).tolist()
        for stat in (means, np.sqrt(np.diag(covariance)), np.linalg.inv(covariance))
    )
    return create_local_df(
        indicators.sparkSession,
        zip(RISK_INDICATORS, *columns, strict=True),
        ANOMALY_MODEL_SCHEMA,
    )


def score(indicators: DataFrame, model: DataFrame) -> DataFrame:
    """Add ``anomaly_score`` and ``main_sign``, the indicator with the highest positive z-score."""
    params = {row.sign: row for row in model.collect()}
    excess_exprs = {
        name: f"greatest({name} - double({params[name].mean}), 0)"
        for name in RISK_INDICATORS
    }
    squared_distance = " + ".join(
        f"double({weight}) * {a}_excess * {b}_excess"
        for a in RISK_INDICATORS
        for b, weight in zip(RISK_INDICATORS, params[a].precision, strict=True)
    )
    z_scores = ", ".join(
        f"struct({name}_excess / {params[name].spread} AS z, '{name}' AS sign)"
        for name in RISK_INDICATORS
    )
    return (
        indicators.selectExpr(
            "*", *(f"{expr} AS {name}_excess" for name, expr in excess_exprs.items())
        )
        .selectExpr(
            "*", f"round(sqrt(greatest({squared_distance}, 0)), 3) AS anomaly_score"
        )
        .selectExpr(
            *indicators.columns,
            "anomaly_score",
            f"if(anomaly_score > 0, greatest({z_scores}).sign, NULL) AS main_sign",
        )
    )


def referrer_anomaly_scores(
    spark: SparkSession, source: Source, store_dir: str | None = None
) -> DataFrame:
    """Return each referrer's anomaly score, rank (highest score first) and risk indicators. Ties share a rank."""
    table_names = (
        "participants",
        "trips",
        "trip_totals",
        "drivers",
        "end_states",
        "users",
        "bonus_requests",
    )
    indicators = add_risk_indicators(
        referrer_counts(Tables(spark, source, *table_names))
    )
    scored = score(
        indicators,
        ProgramStore(spark, store_dir).publish("anomaly_model", fit(indicators)),
    )
    # Scores are bounded and rounded, so the window over distinct scores stays small for any number of referrers.
    rank = (
        F.sum("count").over(Window.orderBy(F.desc("anomaly_score")))
        - F.col("count")
        + 1
    )
    score_ranks = (
        scored.groupBy("anomaly_score")
        .count()
        .select("anomaly_score", rank.alias("place"))
    )
    return lookup_join(scored, score_ranks, "anomaly_score").select(
        "godfather_id",
        "place",
        "anomaly_score",
        "main_sign",
        "recruits",
        "trips",
        "bonuses_paid",
        *RISK_INDICATORS,
    )
