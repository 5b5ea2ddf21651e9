"""Run configuration: the as-of time, rules version and external service identifiers."""

import tomllib
from dataclasses import dataclass, replace
from datetime import UTC, date, datetime, timedelta
from enum import StrEnum
from pathlib import Path

# Cutoff of the sample warehouse data. Scheduled runs pass their own timestamp, which the CLI requires.
DEFAULT_AS_OF = datetime(2024, 4, 5, 6)


class Version(StrEnum):
    """Version of the program's business rules. See the README for the differences."""

    V1 = "v1"
    V2 = "v2"


@dataclass(frozen=True)
class Campaigns:
    """Campaign identifiers in the customer messaging service."""

    new_referral: str = "new_referral"
    referrer_bonus: str = "bonus_referrer"
    applicant_bonus: str = "bonus_referred"


@dataclass(frozen=True)
class Cohort:
    """Analytics service settings for the cohort of enrolled drivers, including the approximate upload batch size."""

    name: str = "referral_participants"
    app_id: int = 1
    id_type: str = "BY_USER_ID"
    owner: str = "growth@program.example"
    published: bool = True
    existing_cohort_id: str = "cohort_1"
    ids_per_document: int = 100_000


@dataclass(frozen=True)
class Run:
    """Configuration for one run. Batch jobs use ``as_of`` instead of the system clock, so runs are reproducible.

    Attributes:
        as_of: Logical run time as a naive UTC datetime. It also identifies the run when a job is restarted.
        version: Version of the rules to apply.
        lookback_days: Number of days before the run date in which a first trip is eligible for enrollment.
        grace_days: Days added to the week limit in the program terms.
        clear_after_days: Days past the deadline after which a referral is cleared in the profiles.
        retire_after_days: Days past the deadline after which a referral is no longer refreshed or exported.
    """

    as_of: datetime = DEFAULT_AS_OF
    version: Version = Version.V2
    lookback_days: int = 4
    grace_days: int = 1
    clear_after_days: int = 7
    retire_after_days: int = 9
    campaigns: Campaigns = Campaigns()
    cohort: Cohort = Cohort()

    def __post_init__(self) -> None:
        if self.as_of.tzinfo is not None:
            raise ValueError("as_of is a UTC time without a zone")
        object.__setattr__(self, "version", Version(self.version))

    @property
    def today(self) -> date:
        return self.as_of.date()

    @property
    def yesterday(self) -> date:
        return self.today - timedelta(days=1)

    @property
    def lookback_start(self) -> date:
        return self.today - timedelta(days=self.lookback_days)

    def under(self, version: Version) -> "Run":
        """Return a copy of this run with the given rules version."""
        return replace(self, version=version)

    def now(self) -> "Run":
        """Return a copy of this run with ``as_of`` set to the current UTC time, for long-running streams."""
        return replace(self, as_of=datetime.now(UTC).replace(tzinfo=None))

    def label(self, job: str) -> str:
        """Return the commit label that ``job`` uses for this run's writes."""
        return f"{job}-{self.as_of:%Y%m%dT%H%M%S}"


DEFAULT_RUN = Run()


def load_run(
    as_of: datetime, version: Version, settings_file: str | None = None
) -> Run:
    """Build a ``Run`` with overrides from an optional TOML file, where ``campaigns`` and ``cohort`` are tables."""
    settings = (
        tomllib.loads(Path(settings_file).read_text(encoding="utf-8"))
        if settings_file
        else {}
    )
    campaigns = Campaigns(**settings.pop("campaigns", {}))
    cohort = Cohort(**settings.pop("cohort", {}))
    return Run(as_of, version, campaigns=campaigns, cohort=cohort, **settings)
