"""The program's state and output tables, stored under one root directory."""

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from vouchline.functions.clock import timestamp_literal
from vouchline.operators import messages
from vouchline.operators.bonuses import REJECTED_LEGS_SCHEMA
from vouchline.operators.delivery import DELIVERY_STATUS_SCHEMA
from vouchline.operators.messages import (
    COHORT_DOCUMENTS_SCHEMA,
    MESSAGES_SCHEMA,
    TRIGGERS_SCHEMA,
)
from vouchline.operators.profiles import PROFILES_SCHEMA
from vouchline.operators.progress import STAGED_TRIPS_SCHEMA
from vouchline.operators.relational import first_per_key, union_all
from vouchline.operators.trips import REGION_ZONES_SCHEMA
from vouchline.settings import Run
from vouchline.sources import folders, retention
from vouchline.sources.bucketed import BucketedTable
from vouchline.sources.indexed import IndexedTable
from vouchline.sources.literals import create_local_df
from vouchline.sources.schemas import (
    BONUS_REQUESTS_SCHEMA,
    LONG,
    PARTICIPANTS_SCHEMA,
    STRING,
    TIMESTAMP_NTZ,
    schema,
)
from vouchline.sources.scratch import new_scratch_path
from vouchline.sources.stored import KeyedTable, StoredTable

log = logging.getLogger(__name__)

REGION_REPORTS_SCHEMA = schema(
    as_of=TIMESTAMP_NTZ, region_id=STRING, new_applicants=LONG, duplicates=LONG
)
REJECTED_PROFILES_SCHEMA = schema(
    PROFILES_SCHEMA, profile_role=STRING, as_of=TIMESTAMP_NTZ
)
JOB_LOG_SCHEMA = schema(
    as_of=TIMESTAMP_NTZ, version=STRING, job=STRING, measure=STRING, value=LONG
)
NOTIFYING_JOBS = ("enroll", "pay", "back_pay")


class VersionMismatchError(ValueError):
    """Raised when a rerun uses a different rules version than the original run."""


class ProgramStore:
    """The program's state and outputs. ``folder`` defaults to a new path under the shared checkpoint directory."""

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = spark
        self.folder = str(folder or new_scratch_path(spark, "store"))
        self.participants = self.table(
            "participants", PARTICIPANTS_SCHEMA, exclusive=True
        )
        self.streamed_enrollments = self.bucketed_table(
            "enrollments", PARTICIPANTS_SCHEMA, "applicant_id", exclusive=True
        )
        self.ledger = self.indexed_table(
            "ledger", BONUS_REQUESTS_SCHEMA, exclusive=True
        )
        self.region_zones = self.table("region_zones", REGION_ZONES_SCHEMA)
        self.staged_trips = self.table("staged_trips", STAGED_TRIPS_SCHEMA)
        self.enrollment_outbox = self.indexed_table(
            "enrollment_outbox", TRIGGERS_SCHEMA
        )
        self.enrollment_outbox.claimed_with(self.streamed_enrollments)
        self.bonus_outbox = self.indexed_table("bonus_outbox", TRIGGERS_SCHEMA)
        self.profile_outbox = self.table("profile_outbox", MESSAGES_SCHEMA)
        self.deliveries = self.keyed_table(
            "deliveries", DELIVERY_STATUS_SCHEMA, "event_key", exclusive=True
        )
        self.cohort = StoredTable(
            spark,
            f"{self.folder}/cohort",
            COHORT_DOCUMENTS_SCHEMA,
            "json",
            ["document_no"],
        )
        self.rejected_legs = self.indexed_table("rejected_legs", REJECTED_LEGS_SCHEMA)
        self.rejected_profiles = self.table(
            "rejected_profiles", REJECTED_PROFILES_SCHEMA
        )
        self.region_reports = self.table("region_reports", REGION_REPORTS_SCHEMA)
        self.job_log = self.table("job_log", JOB_LOG_SCHEMA)

    def table(
        self, name: str, table_schema: StructType, exclusive: bool = False
    ) -> StoredTable:
        return StoredTable(
            self.spark, f"{self.folder}/{name}", table_schema, exclusive=exclusive
        )

    def keyed_table(
        self, name: str, table_schema: StructType, *keys: str, exclusive: bool = False
    ) -> KeyedTable:
        return KeyedTable(
            self.spark, f"{self.folder}/{name}", table_schema, keys, exclusive
        )

    def bucketed_table(
        self, name: str, table_schema: StructType, *keys: str, exclusive: bool = False
    ) -> BucketedTable:
        return BucketedTable(
            self.spark, f"{self.folder}/{name}", table_schema, keys, exclusive
        )

    def indexed_table(
        self, name: str, table_schema: StructType, exclusive: bool = False
    ) -> IndexedTable:
        return IndexedTable(
            self.spark, f"{self.folder}/{name}", table_schema, exclusive=exclusive
        )

    def leftovers(self) -> list[str]:
        """List the directories of expired and abandoned writes from earlier processes, for the caller to delete."""
        table_names = sorted(folders.children(self.spark, self.folder))
        return [
            path
            for name in table_names
            for path in retention.leftovers(self.table(name, schema()))
        ]

    def pin_version(self, run: Run) -> None:
        """Record the run's rules version. Reruns reuse stored results, so they must use the same version."""
        version_dir = f"{self.folder}/versions/{run.label('run')}"
        for pinned in folders.children(self.spark, version_dir):
            if pinned != run.version:
                raise VersionMismatchError(
                    f"the run of {run.as_of} began under {pinned}, not under {run.version}"
                )
        folders.create(self.spark, f"{version_dir}/{run.version}")

    def publish(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite the table ``name`` with ``df`` and read it back."""
        table = self.table(name, df.schema)
        table.replace(df)
        return table.read()

    def as_inputs(self) -> dict[str, DataFrame]:
        """Return the current participants and ledger, keyed by the names of the input tables they replace."""
        if not self.participants.labels():
            raise FileNotFoundError(f"no job has stored participants in {self.folder}")
        stored_tables = {
            "participants": self.participants,
            "bonus_requests": self.ledger,
        }
        return {
            name: table.read()
            for name, table in stored_tables.items()
            if table.labels()
        }

    def outbox(self) -> DataFrame:
        """Return the outbound messages: all triggers and reports, plus the latest cohort and profile updates."""
        return union_all(
            self.enrollment_outbox.read(),
            self.bonus_outbox.read(),
            first_per_key(
                self.profile_outbox.read(),
                ["kind", "recipient_id"],
                [F.desc("event_key")],
            ),
            messages.cohort_uploads(self.cohort.read(), self.cohort.last_label() or ""),
            messages.region_reports(self.region_reports.read()),
            messages.job_reports(
                self.job_log.read().where(F.col("job").isin(*NOTIFYING_JOBS))
            ),
        ).select(MESSAGES_SCHEMA.names)

    def report(self, job: str, run: Run, metrics: Mapping[str, int]) -> None:
        """Log a job's metrics and append them to the job log once per run."""
        log.info(
            "%s as of %s: %s",
            job,
            run.as_of,
            ", ".join(f"{name}={value}" for name, value in metrics.items()),
        )
        rows = [
            (run.as_of, run.version.value, job, name, value)
            for name, value in metrics.items()
        ]
        self.job_log.append_once(
            create_local_df(self.spark, rows, JOB_LOG_SCHEMA), run.label(job)
        )

    def counts(self, run: Run, *metric_names: str) -> DataFrame:
        """Return a run's logged metrics as a single row, with one column per requested metric."""
        agg_exprs = [
            F.zeroifnull(F.max(F.when(F.col("measure") == name, F.col("value")))).alias(
                name
            )
            for name in metric_names
        ]
        return (
            self.job_log.read()
            .where(F.col("as_of") == timestamp_literal(run.as_of))
            .agg(*agg_exprs)
        )
