"""Build outbox messages for external services. Payloads never contain credentials.

``event_key`` is a message's idempotency key. The same event always gets the same key, which lets both the outbox and
the receiver deduplicate messages.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from vouchline.functions.clock import year_first_time
from vouchline.operators.bonuses import REFERRER_LEG
from vouchline.operators.enrollment import enrolled_ids
from vouchline.operators.profiles import FIELDS, Role
from vouchline.operators.relational import union_all
from vouchline.settings import Campaigns, Cohort, Run
from vouchline.sources.schemas import BOOLEAN, LONG, STRING, schema

MESSAGES_SCHEMA = schema(
    event_key=STRING, kind=STRING, recipient_id=STRING, payload=STRING
)
TRIGGERS_SCHEMA = schema(
    event_key=STRING,
    kind=STRING,
    recipient_id=STRING,
    campaign_id=STRING,
    payload=STRING,
)
COHORT_DOCUMENTS_SCHEMA = schema(
    name=STRING,
    app_id=LONG,
    id_type=STRING,
    ids=ArrayType(STRING),
    owner=STRING,
    published=BOOLEAN,
    existing_cohort_id=STRING,
    document_no=LONG,
)

# The recipient of reports.
TEAM_RECIPIENT_ID = "referral_team"
# The names of the profile fields in the messaging service.
ATTRIBUTE_NAME = {
    Role.REFERRER: "referrals_{field}_str",
    Role.APPLICANT: "referrals_gf_{field}_str",
}


def enrollment_triggers(enrolled: DataFrame, campaigns: Campaigns) -> DataFrame:
    """Build campaign triggers that notify the referrer of each new applicant."""
    return _build_triggers(
        enrolled,
        "enrollment",
        "applicant_id",
        "godfather_id",
        F.lit(campaigns.new_referral),
    )


def bonus_triggers(legs: DataFrame, campaigns: Campaigns) -> DataFrame:
    """Build campaign triggers that notify each payee that their bonus was granted."""
    campaign = F.when(
        F.col("type") == REFERRER_LEG, campaigns.referrer_bonus
    ).otherwise(campaigns.applicant_bonus)
    return _build_triggers(legs, "bonus", "referral_bonus_id", "driver_id", campaign)


def trigger_payload(campaign: Column, recipient: Column) -> Column:
    recipients = F.array(F.struct(recipient.alias("external_user_id")))
    return F.to_json(
        F.struct(campaign.alias("campaign_id"), recipients.alias("recipients"))
    )


def profile_updates(complete_profiles: DataFrame, role: Role, run: Run) -> DataFrame:
    """Build messages that overwrite each driver's ten profile attributes."""
    kind = f"{role}_profile"
    attributes = [
        F.col(field).alias(ATTRIBUTE_NAME[role].format(field=field)) for field in FIELDS
    ]
    return complete_profiles.select(
        F.concat(
            F.lit(f"{kind}:"), "external_id", F.lit(f":{run.as_of:%Y-%m-%dT%H:%M:%S}")
        ).alias("event_key"),
        F.lit(kind).alias("kind"),
        F.col("external_id").alias("recipient_id"),
        F.to_json(
            F.struct(F.array(F.struct("external_id", *attributes)).alias("attributes"))
        ).alias("payload"),
    )


def cohort_documents(participants: DataFrame, cohort: Cohort) -> DataFrame:
    """Hash-partition all applicants ever enrolled into documents of roughly ``ids_per_document`` ids each.

    Document 0 always exists, so an empty cohort is exported as an empty list.
    """
    num_documents = F.greatest(F.ceil(F.count("*") / cohort.ids_per_document), F.lit(1))
    ids = enrolled_ids(participants)
    document_no = F.pmod(F.xxhash64("applicant_id"), ids.agg(num_documents).scalar())
    placeholder = participants.sparkSession.range(1, numPartitions=1).toDF(
        "document_no"
    )
    metadata_columns = [
        name
        for name in COHORT_DOCUMENTS_SCHEMA.names
        if name not in ("ids", "document_no")
    ]
    return (
        union_all(ids.withColumn("document_no", document_no), placeholder)
        .groupBy("document_no")
        .agg(F.sort_array(F.collect_list("applicant_id")).alias("ids"))
        .withColumns({name: F.lit(getattr(cohort, name)) for name in metadata_columns})
        .select(COHORT_DOCUMENTS_SCHEMA.names)
    )


def cohort_uploads(documents: DataFrame, export_name: str) -> DataFrame:
    """Build one message per document in the export, addressed to the target cohort."""
    payload = F.struct(
        *(name for name in COHORT_DOCUMENTS_SCHEMA.names if name != "document_no")
    )
    return as_messages(
        documents,
        "cohort",
        [F.lit(export_name), F.col("document_no")],
        F.col("existing_cohort_id"),
        payload,
    )


def region_reports(per_region: DataFrame) -> DataFrame:
    """Build reports for the referral team on how many applicants a run enrolled and skipped in each region."""
    counts = F.struct("new_applicants", "duplicates").alias("counts")
    report = F.struct(format_run_timestamp().alias("as_of"), "region_id", counts)
    return as_messages(
        per_region,
        "region_report",
        [F.col("region_id"), format_run_timestamp()],
        F.lit(TEAM_RECIPIENT_ID),
        report,
    )


def job_reports(job_log: DataFrame) -> DataFrame:
    """Build reports for the referral team with the counts for each job and run."""
    counts = F.map_from_entries(
        F.sort_array(F.collect_list(F.struct("measure", "value")))
    ).alias("counts")
    report = F.struct(format_run_timestamp().alias("as_of"), "job", "counts")
    runs = job_log.groupBy("as_of", "job").agg(counts)
    return as_messages(
        runs,
        "run_report",
        [F.col("job"), format_run_timestamp()],
        F.lit(TEAM_RECIPIENT_ID),
        report,
    )


def format_run_timestamp() -> Column:
    """Format ``as_of`` for use in event keys and reports."""
    return F.translate(year_first_time("as_of"), " ", "T")


def as_messages(
    df: DataFrame,
    kind: str,
    key_parts: list[Column],
    recipient: Column,
    payload: Column,
) -> DataFrame:
    """Build one message per row, keyed by ``kind`` and ``key_parts``, with ``payload`` serialized as JSON."""
    return df.select(
        F.concat_ws(":", F.lit(kind), *key_parts).alias("event_key"),
        F.lit(kind).alias("kind"),
        recipient.alias("recipient_id"),
        F.to_json(payload).alias("payload"),
    )


def _build_triggers(
    events: DataFrame,
    kind: str,
    event_id_column: str,
    recipient_column: str,
    campaign: Column,
) -> DataFrame:
    return events.select(
        F.concat(F.lit(f"{kind}:"), event_id_column).alias("event_key"),
        F.lit(kind).alias("kind"),
        F.col(recipient_column).alias("recipient_id"),
        campaign.alias("campaign_id"),
        trigger_payload(campaign, F.col(recipient_column)).alias("payload"),
    )
