"""Failure alerts for the referral program team.

Each payload contains the alert's ``kind``, ``subject`` and ``reason``, the originating ``job``, an ``urgent`` flag for
notifying the whole team, and a display ``message``. Error messages often include a URL or request, so anything that
looks like a credential is redacted.
"""

import json
import re
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vouchline.functions.text import render_template
from vouchline.operators.messages import (
    TEAM_RECIPIENT_ID,
    as_messages,
    format_run_timestamp,
)

ALERT_KIND = "alert"
# Message kinds that raise an alert on failure, mapped to (originating job, urgent flag).
MONITORED_KINDS = {
    "referrer_profile": ("refresh", False),
    "applicant_profile": ("refresh", False),
    "bonus": ("pay", True),
}
JOB_FAILED_TEMPLATE = "The {job} job of {as_of} failed: {reason}"
WITHHELD_TEMPLATE = "The {job} job held back the {kind} of {subject}: {reason}"
SEND_FAILED_TEMPLATE = (
    "The {job} job's {kind} message for {subject} could not be sent: {reason}"
)
# Match credentials in URL user info, URL paths, key-value settings and auth headers. Group 1 is the prefix to keep.
CREDENTIAL_PATTERNS = (
    r"(://)[^/\s]+(?=@)",
    r"(https?://[^/\s]+/)\S+",
    r"""(?i)((?:password|passwd|pwd|secret|token|signature|key)["']?\s*[:=]\s*)(?:"[^"]*"|'[^']*'|[^\s&;]+)""",
    r"""(?i)(authorization["']?\s*[:=]\s*["']?(?:\w+ +)?|\bbearer +)\S+""",
)
REDACTED = "***"
STACK_FRAME = "\n\tat "


class Message(NamedTuple):
    event_key: str
    kind: str
    recipient_id: str
    payload: str


def build_job_failure_alert(job: str, as_of: datetime, error: Exception) -> Message:
    """Build an alert keyed by job, run and error type. Avoids Spark, since Spark itself may have failed."""
    reason = str(error).partition(STACK_FRAME)[0].strip() or type(error).__name__
    for pattern in CREDENTIAL_PATTERNS:
        reason = re.sub(pattern, rf"\1{REDACTED}", reason)
    message = JOB_FAILED_TEMPLATE.format(job=job, as_of=as_of, reason=reason)
    payload = {
        "kind": "job",
        "subject": job,
        "reason": reason,
        "job": job,
        "urgent": True,
        "message": message,
    }
    event_key = (
        f"{ALERT_KIND}:job:{job}:{as_of:%Y-%m-%dT%H:%M:%S}:{type(error).__name__}"
    )
    return Message(event_key, ALERT_KIND, TEAM_RECIPIENT_ID, json.dumps(payload))


def held_back(rejected_profiles: DataFrame) -> DataFrame:
    """Build one alert per run for each profile excluded from the export because of a null field."""
    failures = rejected_profiles.select(
        render_template("{profile_role}_profile").alias("kind"),
        F.col("external_id").alias("subject"),
        F.lit("incomplete").alias("reason"),
        "as_of",
    )
    return _build_alerts(
        failures,
        [F.lit("held_back"), F.col("kind"), F.col("subject"), format_run_timestamp()],
        WITHHELD_TEMPLATE,
    )


def build_delivery_failure_alerts(statuses: DataFrame) -> DataFrame:
    """Build one alert per monitored message whose latest delivery attempt failed, regardless of retry count."""
    kind = F.substring_index("event_key", ":", 1)
    bonus_leg_key = F.regexp_replace("event_key", "^bonus:", "")
    failures = statuses.where(
        (F.col("status") == "failed") & kind.isin(*MONITORED_KINDS)
    ).select(
        kind.alias("kind"),
        F.when(kind == "bonus", bonus_leg_key)
        .otherwise(F.col("recipient_id"))
        .alias("subject"),
        _redact_credentials(F.col("last_error")).alias("reason"),
        "event_key",
    )
    return _build_alerts(
        failures, [F.lit("not_sent"), F.col("event_key")], SEND_FAILED_TEMPLATE
    )


def _build_alerts(
    failures: DataFrame, event_key_parts: list[Column], template: str
) -> DataFrame:
    origins = (
        F.when(
            F.col("kind") == kind,
            F.struct(F.lit(job).alias("job"), F.lit(urgent).alias("urgent")),
        )
        for kind, (job, urgent) in MONITORED_KINDS.items()
    )
    enriched = failures.withColumn("origin", F.coalesce(*origins)).select(
        "*", "origin.*"
    )
    payload = F.struct(
        "kind",
        "subject",
        "reason",
        "job",
        "urgent",
        render_template(template).alias("message"),
    )
    return as_messages(
        enriched, ALERT_KIND, event_key_parts, F.lit(TEAM_RECIPIENT_ID), payload
    )


def _redact_credentials(text: Column) -> Column:
    for pattern in CREDENTIAL_PATTERNS:
        text = F.regexp_replace(text, pattern, f"$1{REDACTED}")
    return text
