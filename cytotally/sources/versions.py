"""Atomic publishing and retention of versioned folders.

Multiple writes are not atomic as a group, so each version is written to a new folder and then
published with a single empty marker file::

    <root>/versions/<version>/
    <root>/published/<number>-<version>
    <root>/expired/<version>

Readers follow the marker with the highest number. A writer that fails or stops leaves no marker, so
its files are never read.

Writers use optimistic concurrency instead of locks. Each creates its marker, then removes it if it
finds another with the same number. As long as listings are strongly consistent, no two writers can
commit the same number. Cleanup expires other writers' in-progress versions, which then fail to publish.
"""

from __future__ import annotations

import re
import uuid
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import SparkSession

from cytotally.errors import PublicationConflict, StoreNotLoaded, VersionExpired
from cytotally.sources import filesystem

_MARKER = re.compile(r"([0-9]+)-([0-9a-fT-]+)")

# Version folders allocated by this process. Cleanup deletes only these.
_OWN_FOLDERS: set[str] = set()


@dataclass(frozen=True)
class CleanupResult:
    """The folders a cleanup ``removed``, and those it ``left`` because another process owns them.

    Both groups are expired: readers never resolve to them, and they cannot be republished.
    """

    removed: list[str]
    left: list[str]


class Versions:
    """Manage the versions under ``root``. A ``prefix`` lets several histories share that folder."""

    def __init__(self, spark: SparkSession, root: str, prefix: str = ""):
        self.spark = spark
        self.root = root
        self._base = f"{root.rstrip('/')}/{prefix}"

    def begin(self) -> str:
        """Allocate a new version, not yet visible to readers, and return its name."""
        version = f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:16]}"
        _OWN_FOLDERS.add(self.folder_of(version))
        return version

    def folder_of(self, version: str) -> str:
        """Return the folder that contains a version's files."""
        return f"{self._base}versions/{version}"

    def publish(self, version: str, based_on: str | None = None) -> int:
        """Make a version current and return its assigned version number.

        Raises ``PublicationConflict`` if another writer claims that number, or if the ``based_on``
        version is no longer current, which would cause a lost update.
        """
        self._require_kept(version, version)
        latest_no, current_version = max(self._markers(), default=(0, None))
        if based_on in (None, current_version):
            marker = f"{self._base}published/{latest_no + 1:010d}-{version}"
            filesystem.create_marker(self.spark, marker)
            if self._numbered(latest_no + 1) == [version]:
                return latest_no + 1
            filesystem.remove(self.spark, marker)
        raise PublicationConflict(
            f"Another writer has published in {self.root}; run this again."
        )

    def history(self) -> dict[int, str]:
        """Return all published versions, including expired ones, keyed by 1-based version number."""
        return dict(self._markers())

    def kept(self) -> list[str]:
        """Return the retained versions, ordered by when each was last current."""
        expired = set(self._names("expired"))
        newest_first = dict.fromkeys(reversed(self.history().values()))
        return [version for version in reversed(newest_first) if version not in expired]

    def find(self, version_ref: int | str | None = None) -> str:
        """Resolve a version number or name to a version name, defaulting to the current version.

        Raises ``VersionExpired`` if it has expired, and ``StoreNotLoaded`` if it was never published.
        """
        history = self.history()
        if not history:
            raise StoreNotLoaded(f"Nothing has been published in {self.root} yet.")
        if version_ref is None:
            return history[max(history)]
        version = history.get(version_ref, version_ref)
        if version not in history.values():
            raise StoreNotLoaded(f"{self.root} has no published version {version_ref}.")
        self._require_kept(version, version_ref)
        return version

    def expire(self, keep: int) -> CleanupResult:
        """Expire all but the latest ``keep`` versions, along with all unpublished ones.

        Only folders written by this process are deleted. Folders from other runs are just
        reported, because the library never deletes data it did not create. A version is marked
        expired before its files are deleted, so an interrupted cleanup is safe to retry.
        """
        if keep < 1:
            raise ValueError("The current version must be kept.")
        existing = set(self._names("versions"))
        history = self.history()
        # If two writers claimed the latest number, retain both: either may still remove its marker.
        retained = [*self.kept()[-keep:], *self._numbered(max(history, default=0))]
        obsolete = existing.union(history.values()).difference(retained)
        for version in obsolete.difference(self._names("expired")):
            filesystem.create_marker(self.spark, f"{self._base}expired/{version}")
        folders = set(map(self.folder_of, obsolete & existing))
        owned_folders = sorted(_OWN_FOLDERS & folders)
        for folder in owned_folders:
            filesystem.remove(self.spark, folder)
            _OWN_FOLDERS.remove(folder)
        return CleanupResult(
            removed=owned_folders, left=sorted(folders.difference(owned_folders))
        )

    def _require_kept(self, version: str, version_ref: int | str) -> None:
        if filesystem.exists(self.spark, f"{self._base}expired/{version}"):
            raise VersionExpired(f"Version {version_ref} of {self.root} has expired.")

    def _markers(self) -> list[tuple[int, str]]:
        markers = filter(None, map(_MARKER.fullmatch, self._names("published")))
        return [(int(marker[1]), marker[2]) for marker in markers]

    def _numbered(self, version_no: int) -> list[str]:
        return [
            version for marker_no, version in self._markers() if marker_no == version_no
        ]

    def _names(self, subfolder: str) -> list[str]:
        return filesystem.list_names(self.spark, self._base + subfolder)
