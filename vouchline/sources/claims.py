"""Lease-based locks (claims) that allow one writer per folder across threads, processes and machines.

A writer creates its own marker file before listing the others, so if two start concurrently, at least one sees the
other and backs off. This requires no atomic create or rename, only list-after-write consistency, which HDFS and the
major object stores provide.

The lock holder renews its marker with a heartbeat. If its lease expires, it is presumed dead and the next writer
revokes its lock. A holder that resumes detects the revocation before it completes a write. All lease timestamps come
from the storage system.
"""

import logging
import random
import time
import uuid
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from threading import Event, Lock, Thread

from pyspark.sql import SparkSession

from vouchline.sources import folders

log = logging.getLogger(__name__)

LEASE_SETTING = "spark.vouchline.claimLeaseSeconds"
WAIT_SETTING = "spark.vouchline.claimWaitSeconds"
DEFAULT_LEASE_SECONDS = 300
RENEWALS_PER_LEASE = 5
MAX_BACKOFF_SECONDS = 2
REVOKED_SUFFIX = ".revoked"

_held: ContextVar[tuple["Claim", ...]] = ContextVar("held_claims", default=())


class AlreadyClaimed(RuntimeError):
    """Another writer holds the lock on the folder."""


class ClaimLostError(RuntimeError):
    """This writer's lock was revoked, and another writer may have modified the folder since."""


@contextmanager
def claimed(spark: SparkSession, folder: str) -> Iterator["Claim"]:
    """Hold an exclusive, reentrant write lock on the folder for the duration of the block.

    If another writer holds it, wait up to ``WAIT_SETTING`` seconds (default 0), then raise ``AlreadyClaimed``.
    """
    with ExitStack() as stack:
        claim = next(
            (held_claim for held_claim in _held.get() if held_claim.folder == folder),
            None,
        )
        if claim is None:
            claim = stack.enter_context(_acquire_claim(spark, folder))
            stack.callback(_held.reset, _held.set((*_held.get(), claim)))
        yield claim


def _acquire_claim(spark: SparkSession, folder: str) -> "Claim":
    deadline = time.monotonic() + float(spark.conf.get(WAIT_SETTING, "0"))
    while True:
        try:
            return Claim(spark, folder)
        except AlreadyClaimed:
            if time.monotonic() >= deadline:
                raise
            time.sleep(random.uniform(0, MAX_BACKOFF_SECONDS))


class Claim:
    """An acquired folder lock. As a context manager, it renews the lease in the background and releases it on exit."""

    def __init__(self, spark: SparkSession, folder: str):
        self.folder = folder
        self._spark = spark
        self._markers = f"{folder}/_claims"
        self._name = f"{spark.sparkContext.applicationId}-{uuid.uuid4().hex}"
        self._marker = folders.reserve_path(spark, f"{self._markers}/{self._name}")
        self._lease = float(spark.conf.get(LEASE_SETTING, str(DEFAULT_LEASE_SECONDS)))
        self._renewing, self._ended, self._heartbeat = (
            Lock(),
            Event(),
            Thread(target=self._keep_alive, daemon=True),
        )
        try:
            self._contend()
        except BaseException:
            folders.remove_own(spark, self._marker)
            raise

    def __enter__(self) -> "Claim":
        self._heartbeat.start()
        return self

    def __exit__(self, *exc_info) -> None:
        self._ended.set()
        self._heartbeat.join()
        folders.remove_own(self._spark, self._marker)

    def confirm(self) -> None:
        """Renew the lease and raise ``ClaimLostError`` if the lock has been revoked."""
        self._renew()
        if folders.exists(self._spark, self._marker + REVOKED_SUFFIX):
            raise ClaimLostError(f"{self.folder} was taken over by another writer")

    def _contend(self) -> None:
        self._renew()
        if expired_claims := self._lapsed_rivals():
            for name in expired_claims:
                folders.touch(self._spark, f"{self._markers}/{name}{REVOKED_SUFFIX}")
            # Check again to detect a writer that renewed its lease just before it was revoked.
            self._lapsed_rivals()

    def _lapsed_rivals(self) -> list[str]:
        """Return other writers' expired, unrevoked locks. Raise ``AlreadyClaimed`` if any lease is still active."""
        mtimes = folders.get_modification_times(self._spark, self._markers)
        other_claims = [
            name
            for name in mtimes
            if name != self._name and not name.endswith(REVOKED_SUFFIX)
        ]
        for name in other_claims:
            if mtimes[self._name] - mtimes[name] < self._lease:
                raise AlreadyClaimed(
                    f"{self.folder} is being written by {name.rpartition('-')[0]}"
                )
        return [name for name in other_claims if name + REVOKED_SUFFIX not in mtimes]

    def _renew(self) -> None:
        with self._renewing:
            folders.touch(self._spark, self._marker)

    def _keep_alive(self) -> None:
        while not self._ended.wait(self._lease / RENEWALS_PER_LEASE):
            try:
                self._renew()
            except Exception:
                log.warning(
                    "could not renew the claim on %s", self.folder, exc_info=True
                )
