"""Reports on bonus liabilities, payouts and ledger reconciliation. Amounts are never summed across currencies."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vouchline.functions import rules
from vouchline.functions.choices import first_matching_label, min_by_sort_key, sort_key
from vouchline.functions.clock import to_date, month_start
from vouchline.operators import bonuses, progress
from vouchline.operators.enrollment import ENROLLMENT_ORDER
from vouchline.operators.relational import (
    first_per_key,
    flag_members,
    lookup_join,
    union_all,
)
from vouchline.operators.sequences import hash_block, number_rows
from vouchline.settings import DEFAULT_RUN, Run, Version
from vouchline.sources.scratch import materialize
from vouchline.sources.tables import Source, Tables

ACCOUNT_KEY_COLUMNS = ("region_id", "currency", "currency_factor")


def get_owed_bonus_legs(
    spark: SparkSession, source: Source, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Return the bonus legs of achieved referrals not yet marked paid, in ledger format, with any rejection reason."""
    return bonuses.owed_legs(Tables(spark, source).participants, run).select(
        bonuses.REJECTED_LEGS_SCHEMA.names
    )


def preview_payments(
    spark: SparkSession, source: Source, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Dry-run the payment job, totaling the legs that would be paid, skipped or rejected per region and currency."""
    tables = Tables(spark, source, "participants", "bonus_requests")
    owed = bonuses.owed_legs(tables.participants, run)
    owed = flag_members(owed, tables.bonus_requests, "referral_bonus_id", "is_booked")
    status = first_matching_label(
        {"rejected": "reject_reason IS NOT NULL", "in_ledger": "is_booked"},
        otherwise="repeated",
    )
    accepted = bonuses.accepted_legs(owed.where("NOT is_booked"))
    # Count valid unpaid legs as duplicates, then reclassify accepted ones with offsets to avoid ranking all duplicates.
    adjustment_expr = (
        "stack(2, 'new', 1, amount, 'repeated', -1, -amount) AS (status, legs, amount)"
    )
    classified = owed.select(
        *ACCOUNT_KEY_COLUMNS, status.alias("status"), F.lit(1).alias("legs"), "amount"
    )
    return (
        union_all(
            classified, accepted.selectExpr(*ACCOUNT_KEY_COLUMNS, adjustment_expr)
        )
        .groupBy(*ACCOUNT_KEY_COLUMNS, "status")
        .agg(F.sum("legs").alias("legs"), F.sum("amount").alias("total_amount"))
        .where("legs > 0")
    )


def reconcile_ledger(spark: SparkSession, source: Source) -> DataFrame:
    """Reconcile participants against the ledger and return each mismatched bonus id with its discrepancy type."""
    tables = Tables(spark, source, "participants", "bonus_requests")
    expected = bonuses.referral_legs(tables.participants).select(
        "referral_bonus_id",
        F.col("amount").alias("expected_amount"),
        rules.is_marked_paid().alias("is_marked"),
    )
    booked = bonuses.program_payments(tables.bonus_requests).select(
        "referral_bonus_id", "id", "amount"
    )
    finding_rules = {
        "no_referral": "expected_amount IS NULL",
        "lost_leg": "is_marked AND ledger_rows = 0",
        "paid_twice": "ledger_rows > 1",
        "wrong_amount": "ledger_rows = 1 AND ledger_amount IS DISTINCT FROM expected_amount",
        "not_marked": "ledger_rows = 1 AND NOT is_marked",
    }
    return (
        union_all(expected, booked)
        .groupBy("referral_bonus_id")
        .agg(
            F.max("expected_amount").alias("expected_amount"),
            F.bool_or("is_marked").alias("is_marked"),
            F.count("id").alias("ledger_rows"),
            F.sum("amount").alias("ledger_amount"),
        )
        .select(
            "referral_bonus_id",
            first_matching_label(finding_rules).alias("finding"),
            "expected_amount",
            "ledger_rows",
            "ledger_amount",
        )
        .where("finding IS NOT NULL")
    )


def find_duplicate_payments(spark: SparkSession, source: Source) -> DataFrame:
    """Find duplicate bonus payments in the ledger, each with its original payment id and reversal amount."""
    payments = bonuses.program_payments(Tables(spark, source).bonus_requests)
    originals = (
        payments.groupBy("referral_bonus_id")
        .agg(
            F.min(sort_key("created_at_utc", "id")).alias("original"),
            F.count("*").alias("payments"),
        )
        .where("payments > 1")
    )
    return (
        lookup_join(payments, originals, "referral_bonus_id")
        .where("id != original.id")
        .select(
            "id",
            "referral_bonus_id",
            "driver_id",
            "currency",
            F.col("original.id").alias("original_id"),
            F.expr("-bigint(amount) AS reversal_amount"),
            F.date_diff(
                to_date("created_at_utc"), to_date("original.created_at_utc")
            ).alias("days_after"),
        )
    )


def find_unearned_bonuses(spark: SparkSession, source: Source) -> DataFrame:
    """Find payments not supported by valid trips, with the actual amount paid per bonus id, payee and currency.

    The refresh job counts duplicate loads and prices, and version 2 never re-evaluates an achieved referral, so
    corrections and late-arriving price anomalies go undetected. This report recounts trips for each paid bonus id's
    referral, whether or not it is marked paid. A bonus is earned, and excluded, if any of its rows meets its target.
    Otherwise ``finding`` is ``no_referral``, ``no_deadline`` or ``no_target`` if it cannot be evaluated, and
    ``unearned`` if finance may claw it back. The target and trip count come from the row with the smallest shortfall.
    """
    tables = Tables(spark, source, *progress.INPUTS[Version.V2], "bonus_requests")
    payments = bonuses.program_payments(tables.bonus_requests)
    leg_columns = [
        "referral_bonus_id",
        "applicant_id",
        "dateline_dttm",
        "conditions_required_do",
    ]
    legs = bonuses.explode_legs(tables.participants).select(leg_columns).distinct()
    paid_legs = lookup_join(
        legs,
        payments.select("referral_bonus_id").distinct(),
        "referral_bonus_id",
        "left_semi",
    )
    shortfalls = (
        progress.recount_valid_trips(tables, materialize(paid_legs))
        .withColumn("shortfall", F.col("conditions_required_do") - F.col("valid_trips"))
        .groupBy("referral_bonus_id")
        .agg(
            *min_by_sort_key("shortfall", "conditions_required_do", "valid_trips"),
            F.bool_or(F.isnull("dateline_dttm")).alias("lacks_deadline"),
            F.bool_or(F.isnull("conditions_required_do")).alias("lacks_target"),
        )
    )
    finding_rules = {
        "no_referral": "lacks_deadline IS NULL",
        "no_deadline": "lacks_deadline",
        "no_target": "lacks_target",
    }
    payment_totals = payments.groupBy("referral_bonus_id", "driver_id", "currency").agg(
        F.count("*").alias("ledger_rows"), F.sum("amount").alias("paid_amount")
    )
    return (
        lookup_join(payment_totals, shortfalls, "referral_bonus_id", "left")
        .where("shortfall IS NULL OR shortfall > 0")
        .withColumn(
            "finding", first_matching_label(finding_rules, otherwise="unearned")
        )
        .select(
            *payment_totals.columns, "finding", "conditions_required_do", "valid_trips"
        )
    )


def roll_up_payouts(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate all ledger rows by currency, region and accounting month, with region and currency subtotals."""
    ledger = Tables(spark, source).bonus_requests.withColumn(
        "month_start", month_start("amount_dated_at")
    )
    dimensions = ["currency", "region_id", "month_start"]
    grain = first_matching_label(
        {"currency": "grouping(region_id) = 1", "region": "grouping(month_start) = 1"},
        otherwise="month",
    )
    return (
        ledger.groupingSets([dimensions, dimensions[:2], dimensions[:1]], *dimensions)
        .agg(
            grain.alias("grain"),
            F.count("*").alias("requests"),
            F.count_distinct("driver_id").alias("payees"),
            F.zeroifnull(F.sum("amount")).alias("total_minor"),
            F.expr(
                "coalesce(sum(if(currency_factor > 0, amount / currency_factor, NULL)), 0) AS total_major"
            ),
        )
        .select(
            "grain", *dimensions, "requests", "payees", "total_minor", "total_major"
        )
    )


def compute_open_liability(spark: SparkSession, source: Source) -> DataFrame:
    """Sum unpaid bonuses per region and currency, split into due, still possible and lapsed (earned but expired)."""
    tables = Tables(spark, source, "participants", "bonus_requests")
    bucket_rules = {
        "due": F.col("state") == rules.ACHIEVED,
        "possible": rules.is_running(),
        "lapsed": F.col("state").isin(rules.CLEAR, rules.OBSOLETE) & rules.met_target(),
    }
    unpaid = (
        first_per_key(tables.participants, "applicant_id", ENROLLMENT_ORDER)
        .withColumn("bucket", first_matching_label(bucket_rules))
        .where(~rules.is_marked_paid() & F.col("bucket").isNotNull())
    )
    return (
        bonuses.not_in_ledger(bonuses.referral_legs(unpaid), tables.bonus_requests)
        .groupBy(*ACCOUNT_KEY_COLUMNS, "bucket")
        .agg(
            F.count_distinct("applicant_id").alias("applicants"),
            F.count("*").alias("legs"),
            F.sum("amount").alias("total_amount"),
        )
    )


def build_driver_bonus_statement(spark: SparkSession, source: Source) -> DataFrame:
    """Return each driver's monthly bonuses, split by role, with a running total for the calendar year."""
    ledger = Tables(spark, source).bonus_requests
    is_referrer = F.col("referral_bonus_id").endswith(
        bonuses.LEG_SUFFIXES[bonuses.REFERRER_LEG]
    )
    is_referred = F.col("referral_bonus_id").endswith(
        bonuses.LEG_SUFFIXES[bonuses.APPLICANT_LEG]
    )
    roles = {
        "as_referrer": is_referrer,
        "as_referred": is_referred,
        "other_amount": ~(is_referrer | is_referred),
    }
    payee_columns = ["driver_id", "currency", "currency_factor"]
    month = month_start(F.coalesce("amount_dated_at", to_date("created_at_utc"))).alias(
        "month_start"
    )
    ytd_window = Window.partitionBy(*payee_columns, F.year("month_start")).orderBy(
        "month_start"
    )
    sums = (
        F.zeroifnull(F.sum(F.when(condition, F.col("amount")))).alias(name)
        for name, condition in roles.items()
    )
    return (
        ledger.groupBy(*payee_columns, month)
        .agg(F.count("*").alias("requests"), *sums)
        .withColumn("year_to_date", F.sum(F.expr(" + ".join(roles))).over(ytd_window))
    )


def sample_payouts_for_audit(
    spark: SparkSession, source: Source, one_in: int = 50, seed: int = 0
) -> DataFrame:
    """Return a random sample of the program's payments, stratified by region, for manual audit.

    Rows are selected in order of a seeded hash of their id, so the sample is deterministic for a given seed.
    ``weight`` is the number of rows that each sampled row represents.
    """
    payments = bonuses.program_payments(Tables(spark, source).bonus_requests)
    payments = payments.withColumn("lot", F.xxhash64(F.lit(seed), "id"))
    region_counts = payments.groupBy("region_id").agg(F.count("*").alias("region_rows"))
    ranked = number_rows(
        payments, "region_id", ["lot", "id"], hash_block("lot"), "draw_no"
    )
    sample_size = F.ceil(F.col("region_rows") / one_in)
    weight = (F.col("region_rows") / sample_size).alias("weight")
    return (
        lookup_join(ranked, region_counts, "region_id")
        .where(F.col("draw_no") <= sample_size)
        .select(
            "id",
            "region_id",
            "referral_bonus_id",
            "driver_id",
            "amount",
            "region_rows",
            weight,
        )
    )
