"""Validate participant rows against the program's business rules."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vouchline.functions import rules
from vouchline.functions.choices import all_matching_labels
from vouchline.functions.clock import valid_zone_or_null
from vouchline.operators.relational import lookup_join
from vouchline.operators.terms import TERM_SNAPSHOT_COLUMNS
from vouchline.settings import Run


def with_rule_violations(participants: DataFrame, run: Run) -> DataFrame:
    """Add ``broken_rules``, listing the names of the rules that each row violates."""
    duplicates = (
        participants.groupBy("applicant_id")
        .agg(F.count("*").alias("copies"))
        .where("copies > 1")
    )
    checks = {
        "repeated_applicant": "copies IS NOT NULL",
        "unknown_state": ~F.col("state").isin(*rules.STATES),
        "bad_zone": valid_zone_or_null("timezone").isNull(),
        "missing_terms": " OR ".join(
            f"{name} IS NULL" for name in TERM_SNAPSHOT_COLUMNS.values()
        ),
        "missing_deadline": "dateline_dttm IS NULL",
        "wrong_deadline": F.col("dateline_dttm")
        != rules.deadline(F.col("conditions_week_num"), run),
        "negative_count": "do_num < 0 OR do_strange_num < 0",
        "self_referral": "godfather_id = applicant_id OR applicant_code = applicant_email",
    }
    return (
        lookup_join(participants, duplicates, "applicant_id", "left")
        .withColumn("broken_rules", all_matching_labels(checks))
        .drop("copies")
    )
