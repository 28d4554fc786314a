"""Versioned exports published through pointer files, so readers always see a complete version.

Each version (edition) is written to a new folder under the export path and published by creating
an empty file of the same name in ``_published``. The name that sorts last is the current version.
Nothing is renamed or overwritten, so publishing is atomic and cheap, even on object stores.
"""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession

from sitewarden.sources import filesystem

POINTER_DIR = "_published"

_EDITION_PATTERN = re.compile("edition-([0-9]{8})-[0-9a-f]{8}")


@dataclass(frozen=True)
class VersionedExport:
    """A versioned export stored under ``path``. Supports only one writer at a time."""

    spark: SparkSession
    path: str

    def editions(self) -> list[str]:
        """Return the folders of published versions that have not expired, oldest first."""
        return sorted(self._published() & self._named_in(self.path))

    def current(self) -> str:
        """Return the current version's folder, or ``path`` for unversioned external data."""
        return max(self._published(), default=self.path)

    @contextmanager
    def publishing(self) -> Iterator[str]:
        """Yield a new output folder and publish it as the current version if the block succeeds.

        The folder is deleted on failure. Raises ``FileExistsError`` if ``path`` contains anything
        other than versions and their pointers.
        """
        names = filesystem.list_entry_names(self.spark, self.path)
        if not all(
            name == POINTER_DIR or _EDITION_PATTERN.fullmatch(name) for name in names
        ):
            raise FileExistsError(
                f"{self.path} holds files that are no editions of an export"
            )
        versions = [
            int(match[1]) for match in map(_EDITION_PATTERN.fullmatch, names) if match
        ]
        name = f"edition-{max(versions, default=0) + 1:08}-{uuid.uuid4().hex[:8]}"
        with filesystem.making(self.spark, f"{self.path}/{name}") as folder:
            yield folder
        filesystem.write_bytes(self.spark, f"{self.path}/{POINTER_DIR}/{name}", b"")

    def superseded_folders(self) -> list[str]:
        """Return folders of older versions, including unpublished ones left by killed runs."""
        current = self.current()
        return sorted(
            folder for folder in self._named_in(self.path) if folder < current
        )

    def _published(self) -> set[str]:
        return self._named_in(f"{self.path}/{POINTER_DIR}")

    def _named_in(self, folder: str) -> set[str]:
        names = filter(
            _EDITION_PATTERN.fullmatch, filesystem.list_entry_names(self.spark, folder)
        )
        return {f"{self.path}/{name}" for name in names}
