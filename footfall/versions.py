"""Versioned JSON manifests. The latest one defines a table's contents, and creating the next one is the commit."""

from __future__ import annotations

import json

from footfall.files import Folder

VERSIONS_PER_GROUP = 1000


class VersionLog:
    """A log of versions under `folder/name`, grouped into subdirectories so finding the latest lists few files."""

    def __init__(self, folder: Folder, name: str):
        self._folder, self._name = folder, name
        self._known = -1

    def newest(self) -> int:
        """Return the latest version number, or -1 if the log is empty."""
        number = (
            self._known
            if self._known >= 0 and self._folder.exists(self._file(self._known))
            else -1
        )
        while number >= 0 and self._folder.exists(self._file(number + 1)):
            number += 1
        # Old versions are deleted one group at a time, so gaps can only occur at group boundaries.
        self._known = (
            number if (number + 1) % VERSIONS_PER_GROUP else self._last_listed()
        )
        return self._known

    def numbers(self) -> list[int]:
        """Return all existing version numbers, oldest first."""
        return [
            number
            for group in self._folder.children(self._name)
            for number in self._listed(group)
        ]

    def read(self, number: int) -> dict:
        return json.loads(self._folder.read_text(self._file(number)))

    def write(self, number: int, content: dict) -> None:
        """Commit a version. Fails if another writer has already committed the same version number."""
        self._folder.create_reserved(self.group_of(number))
        self._folder.write_text(self._file(number), json.dumps(content))
        self._known = number

    def group_of(self, number: int) -> str:
        """Return the relative path of the group directory that contains a version."""
        return f"{self._name}/{number // VERSIONS_PER_GROUP:09d}"

    def _file(self, number: int) -> str:
        return f"{self.group_of(number)}/{number:012d}.json"

    def _listed(self, group: str) -> list[int]:
        return [
            int(file.removesuffix(".json"))
            for file in self._folder.children(f"{self._name}/{group}")
        ]

    def _last_listed(self) -> int:
        for group in reversed(self._folder.children(self._name)):
            if numbers := self._listed(group):
                return numbers[-1]
        return -1
