"""Versioned output directories (``v000001``, ...). A version is committed once it has a ``_SUCCESS`` marker."""

from __future__ import annotations

import re
from collections.abc import Iterator

from pyspark.sql import DataFrameWriter

from loanscope.sources.files import Location

SUCCESS_MARKER_OPTION = "mapreduce.fileoutputcommitter.marksuccessfuljobs"

_SUCCESS_MARKER = "_SUCCESS"
_VERSION_NAME = re.compile(r"v(\d{6,})(-[a-z0-9-]+)?")


class Versions:
    """The version directories of a single table or report."""

    def __init__(self, location: Location):
        self.location = location

    def started(self) -> dict[int, Location]:
        """Return all versions, including uncommitted ones, keyed by version number in descending order."""
        matches = (
            (_VERSION_NAME.fullmatch(child.name), child)
            for child in self.location.children()
        )
        versions = {int(match[1]): child for match, child in matches if match}
        return {number: versions[number] for number in sorted(versions, reverse=True)}

    def newest_first(self) -> Iterator[Location]:
        """Iterate over committed versions, newest first."""
        return filter(is_finished, self.started().values())

    def newest(self) -> Location | None:
        return next(self.newest_first(), None)

    def numbered(self, number: int, suffix: str = "") -> Location:
        return self.location / f"v{number:06d}{suffix}"

    def next(self) -> Location:
        """Return the next version's location, numbered after all existing versions, committed or not."""
        return self.numbered(max(self.started(), default=0) + 1)

    def add(self, writer: DataFrameWriter) -> Location:
        """Write the next version using ``writer``."""
        return save_with_success_marker(writer, self.next())


def save_with_success_marker(writer: DataFrameWriter, target: Location) -> Location:
    writer.option(SUCCESS_MARKER_OPTION, True).save(target.path)
    return target


def write_success_marker(version: Location) -> None:
    (version / _SUCCESS_MARKER).write_bytes(b"")


def is_finished(version: Location) -> bool:
    return (version / _SUCCESS_MARKER).exists()
