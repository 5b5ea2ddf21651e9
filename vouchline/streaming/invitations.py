"""A persisted index of open invitations, used to look up referrers for first trips without scanning the warehouse.

Each application's invitation code is resolved to its referrer once per version of the warehouse files, and the
result is bucketed by driver. A micro-batch then reads only the buckets that contain its drivers.
"""

from pyspark.sql import DataFrame

from vouchline.operators.enrollment import INVITATIONS_SCHEMA, open_invitations
from vouchline.operators.relational import union_all
from vouchline.plans.store import ProgramStore
from vouchline.sources import retention
from vouchline.sources.tables import Tables

SOURCE_TABLES = ("drivers", "users", "applications", "participants")


class InvitationIndex:
    """A stream's view of the invitation index in ``store``, starting from the current version of ``tables``."""

    def __init__(self, store: ProgramStore, tables: Tables):
        self.table = store.bucketed_table(
            "open_invitations", INVITATIONS_SCHEMA, "fk_driver_id"
        )
        self._participants = store.participants
        self._last_seen = self._edition(tables)

    def catch_up(self, tables: Tables) -> bool:
        """Rebuild a stale index if the sources are stable, and return whether it is up to date with ``tables``.

        A rebuild costs more than one warehouse scan, so it is deferred until the source version is unchanged since the
        previous check. Tables that are not file-backed have no version and are never indexed.
        """
        source_version = self._edition(tables)
        is_stable, self._last_seen = source_version == self._last_seen, source_version
        if (
            source_version is not None
            and is_stable
            and self.table.last_label() != source_version
        ):
            enrolled = union_all(tables.participants, self._participants.read())
            self.table.replace(open_invitations(tables, enrolled), source_version)
            retention.retain_latest_versions(self.table, 1)
        return source_version is not None and self.table.last_label() == source_version

    def of_drivers(self, first_trips: DataFrame) -> DataFrame:
        return self.table.read_keys(first_trips)

    def _edition(self, tables: Tables) -> str | None:
        files_version = tables.edition(*SOURCE_TABLES)
        return files_version and f"{files_version}-{len(self._participants.commits())}"
