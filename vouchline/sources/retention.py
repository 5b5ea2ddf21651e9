"""Retention policies that expire old versions of a stored table.

An expired commit can no longer be read, but it keeps its label so that a rerun can still detect it. Its files are
deleted immediately if this process wrote them. The library deletes nothing else: folders written by earlier processes
are reported by ``leftovers``. They are never read again, and the store's owner can delete them at any time.
"""

from collections.abc import Collection, Sequence
from itertools import takewhile

from vouchline.sources import folders
from vouchline.sources.stored import (
    EXPIRED_MARKER_PREFIX,
    Commit,
    StoredTable,
    get_active_commits,
)


def retain_labels(table: StoredTable, labels: Collection[str]) -> None:
    """Retain the table version as of each label's last commit, and every version after the latest of these."""
    commits = table.commits()
    end_offsets = {
        commit.label: offset
        for offset, commit in enumerate(commits, 1)
        if commit.label in labels
    }.values()
    if end_offsets:
        _expire_commits(
            table,
            commits[: max(end_offsets)],
            {
                commit
                for end in end_offsets
                for commit in get_active_commits(commits[:end])
            },
        )


def retain_latest_versions(table: StoredTable, num_versions: int) -> None:
    """Retain the latest ``num_versions`` replacements. The current version is always retained."""
    labels = dict.fromkeys(
        commit.label for commit in reversed(table.commits()) if commit.kind == "replace"
    )
    retain_labels(table, list(labels)[: max(num_versions, 1)])


def retain_for_replay(table: StoredTable, label: str) -> None:
    """Retain what is needed to replay the batch with this label: the preceding table version and its own commits."""
    prior_commits = list(
        takewhile(lambda commit: commit.label != label, table.commits())
    )
    if prior_commits:
        _expire_commits(table, prior_commits, set(get_active_commits(prior_commits)))


def leftovers(table: StoredTable) -> list[str]:
    """Return the folders of expired commits and abandoned writes that still exist."""
    commits = table.commits()
    existing_names = set(folders.children(table.spark, table.folder))
    obsolete = [commit for commit in commits if commit.is_expired] + (
        _find_abandoned_writes(table, commits) if commits else []
    )
    return [
        commit.folder for commit in sorted(obsolete) if commit.name in existing_names
    ]


def _expire_commits(
    table: StoredTable, commits: Sequence[Commit], to_retain: Collection[Commit]
) -> None:
    """Expire the commits that are not in ``to_retain``.

    All expiry markers are written before any delete, so an interruption never leaves a partially deleted version that
    appears complete.
    """
    to_expire = [commit for commit in commits if commit not in to_retain]
    for commit in to_expire:
        if not commit.is_expired:
            folders.touch(
                table.spark, f"{table.folder}/{EXPIRED_MARKER_PREFIX}{commit.name}"
            )
    for commit in to_expire + _find_abandoned_writes(table, commits):
        folders.remove_own(table.spark, commit.folder)


def _find_abandoned_writes(
    table: StoredTable, commits: Sequence[Commit]
) -> list[Commit]:
    """Return the write attempts that started before the last of ``commits`` and were never committed."""
    committed = {commit.folder for commit in commits}
    return [
        attempt
        for attempt in table.attempts()
        if attempt.number < commits[-1].number and attempt.folder not in committed
    ]
