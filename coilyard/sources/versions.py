"""Versioned storage for directory-based artifacts, such as models.

Each save writes to a new directory that is not yet visible to readers. It is then committed by atomically creating a
small pointer file named after the next version number; the highest number is the current version. Versions are never
modified or deleted, so an interrupted save leaves earlier versions intact and reads are safe during a save.
"""

import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import SparkSession

from coilyard.sources.tables import list_folder, publish_document, read_text_file


class VersionError(LookupError):
    """Raised when the requested version has not been published."""


@dataclass(frozen=True)
class Versions:
    spark: SparkSession
    path: str

    def numbers(self) -> list[int]:
        """Return the published version numbers in ascending order."""
        return sorted(
            int(name)
            for name in list_folder(self.spark, f"{self.path}/versions")
            if name.isdecimal()
        )

    def folder(self, number: int | None = None) -> str:
        """Return the directory of the given version, defaulting to the current one."""
        numbers = self.numbers()
        number = max(numbers, default=1) if number is None else number
        if number not in numbers:
            raise VersionError(f"{self.path} has no version {number}")
        return f"{self.path}/{read_text_file(self.spark, self._pointer(number))}"

    def resolve(self, number: int | None = None) -> str:
        """Like ``folder``, but fall back to ``path`` for unversioned data when no version is requested."""
        return (
            self.folder(number) if number is not None or self.numbers() else self.path
        )

    def publish[Stored](self, save: Callable[[str], Stored]) -> tuple[int, Stored]:
        """Call ``save`` on a new directory and commit it. Return the new version number and the result of ``save``."""
        relative_path = f"saves/{uuid.uuid4().hex}"
        result = save(f"{self.path}/{relative_path}")
        number = max(self.numbers(), default=0) + 1
        # A concurrent writer may have already claimed this version number.
        while not publish_document(self.spark, self._pointer(number), relative_path):
            number += 1
        return number, result

    def revise[Stored](
        self, save: Callable[[str | None, str], Stored]
    ) -> tuple[int, Stored]:
        """Like ``publish``, but pass the current version's directory (or None) as the first argument to ``save``.

        If a concurrent writer commits first, ``save`` is retried on top of that version to avoid a lost update.
        """
        while True:
            base_version = max(self.numbers(), default=0)
            relative_path = f"saves/{uuid.uuid4().hex}"
            result = save(
                self.folder(base_version) if base_version else None,
                f"{self.path}/{relative_path}",
            )
            if publish_document(
                self.spark, self._pointer(base_version + 1), relative_path
            ):
                return base_version + 1, result

    def _pointer(self, number: int) -> str:
        return f"{self.path}/versions/{number:06}"
