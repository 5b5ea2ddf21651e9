"""The validation job, which runs before the other jobs to catch rows corrupted by manual edits or earlier runs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vouchline.operators.validation import with_rule_violations
from vouchline.plans.store import ProgramStore
from vouchline.session import run_concurrently
from vouchline.settings import DEFAULT_RUN, Run
from vouchline.sources.tables import Source, Tables


def run_participant_validation(
    spark: SparkSession,
    source: Source,
    run: Run = DEFAULT_RUN,
    store_dir: str | None = None,
) -> DataFrame:
    """Split participants into clean and quarantine tables, and return violation counts per applicant and rule."""
    store = ProgramStore(spark, store_dir)
    validated = with_rule_violations(Tables(spark, source).participants, run)
    has_violations = F.size("broken_rules") > 0
    quarantined, _ = run_concurrently(
        spark,
        lambda: store.publish(
            "quarantined_participants", validated.where(has_violations)
        ),
        lambda: store.publish(
            "clean_participants", validated.where(~has_violations).drop("broken_rules")
        ),
    )
    return (
        quarantined.select("applicant_id", F.explode("broken_rules").alias("rule_name"))
        .groupBy("applicant_id", "rule_name")
        .agg(F.count("*").alias("bad_rows"))
    )
