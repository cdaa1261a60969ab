"""Allocate unique version numbers to concurrent writers of a stored table.

A writer creates a claim file in the candidate version's folder, then lists that folder. It acquires the
version if its claim is the only one. The later of two writers always sees the earlier claim, so at most one
succeeds. This needs no lock service, exclusive create or rename, only list-after-write consistency.
"""

import random
import re
import time
import uuid

from gridprep.sources.filesystem import children, open_filesystem

# Maximum random backoff before retrying. Writers that see each other's claims both fail and retry.
MAX_WAIT_SECONDS = 0.05

_VERSION_FOLDER_PATTERN = re.compile(r"version=(\d+)")
_CLAIM = "_CLAIM"
_SNAPSHOT_CLAIM = f"{_CLAIM}_SNAPSHOT"


class VersionAllocator:
    """Allocates ``version=N`` folders under a qualified path. Versions that are never committed stay unused."""

    def __init__(self, path: str):
        self.files, self.root = open_filesystem(path)

    def versions(self) -> list[int]:
        """List all allocated versions, committed or not, in ascending order."""
        names = (entry.base_name for entry in children(self.files, self.root))
        return sorted(
            int(match[1])
            for match in map(_VERSION_FOLDER_PATTERN.fullmatch, names)
            if match
        )

    def claim(self, for_snapshot: bool = False) -> int:
        """Allocate a unique version that is higher than any allocated before the call."""
        claim_name = f"{_SNAPSHOT_CLAIM if for_snapshot else _CLAIM}-{uuid.uuid4().hex}"
        while True:
            version = max(self.versions(), default=0) + 1
            self.files.create_dir(folder := f"{self.root}/version={version}")
            self.files.open_output_stream(f"{folder}/{claim_name}").close()
            if self._claims(version) == [claim_name]:
                return version
            time.sleep(random.uniform(0, MAX_WAIT_SECONDS))

    def has_snapshot_after(self, version: int) -> bool:
        """Return whether a later version has been claimed for a snapshot."""
        later_versions = (v for v in self.versions() if v > version)
        return any(
            name.startswith(_SNAPSHOT_CLAIM)
            for v in later_versions
            for name in self._claims(v)
        )

    def _claims(self, version: int) -> list[str]:
        names = (
            entry.base_name
            for entry in children(self.files, f"{self.root}/version={version}")
        )
        return [name for name in names if name.startswith(_CLAIM)]
