"""A Parquet table that supports upserts by key."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import max_by, regexp_extract, struct

from loanscope.sources.files import Location
from loanscope.sources.outputs import OutputFolder
from loanscope.sources.versions import Versions, is_finished, save_with_success_marker

_CHANGES = "-changes"
_SINCE = "-since-"


@dataclass(frozen=True)
class _Layer:
    """A committed version that covers all versions from ``since`` through its own version number."""

    location: Location
    since: int

    @cached_property
    def size(self) -> int:
        return self.location.size()


class KeyedTable:
    """A merge-on-read table stored as a base snapshot plus delta layers. Reads return the latest row per key.

    Upserts are atomic and idempotent, and write only the given rows. Once ``max_layers`` deltas accumulate, the most
    recent ones are compacted into one. If the deltas total at least 10% of the base size, the table is compacted into
    a new base snapshot instead. This keeps reads and upserts from slowing down as the version history grows.

    The directory is listed once, when the table is opened. Keys must not be null. Concurrent writers are not supported.
    """

    def __init__(
        self, folder: OutputFolder, name: str, keys: list[str], max_layers: int = 24
    ):
        self.spark = folder.spark
        self.keys = keys
        self.max_layers = max(max_layers, 2)
        self._versions = Versions(folder.location / name)
        all_versions = self._versions.started()
        self._last_number = max(all_versions, default=0)
        self._layers: list[_Layer] = []
        for number, version in all_versions.items():
            if (not self._layers or number < self._layers[0].since) and is_finished(
                version
            ):
                since = (
                    int(version.name.partition(_SINCE)[2] or number)
                    if _CHANGES in version.name
                    else 0
                )
                self._layers.insert(0, _Layer(version, since))

    def exists(self) -> bool:
        return bool(self._layers)

    def read(self) -> DataFrame:
        """Return the current rows by merging the deltas with the base snapshot."""
        if not self._layers:
            raise FileNotFoundError(
                f"{self._versions.location} has not been written yet"
            )
        base, *deltas = self._layers
        base_df = self.spark.read.parquet(base.location.path)
        if not deltas:
            return base_df
        latest_df = self._newest_rows(deltas).to(base_df.schema)
        return latest_df.unionByName(
            base_df.join(latest_df.select(*self.keys), self.keys, "left_anti")
        )

    def upsert(self, df: DataFrame) -> None:
        """Insert or replace rows by key. ``df`` must contain at most one row per key."""
        self._replace_layers(len(self._layers), df)
        if len(self._layers) <= self.max_layers:
            return
        sizes = [layer.size for layer in self._layers]
        if 10 * sum(sizes[1:]) >= sizes[0]:
            self._replace_layers(0, self.read())
            return
        # To limit write amplification, compact from the first delta that is no larger than all newer deltas combined.
        candidates = (
            i for i in range(1, len(sizes) - 1) if sizes[i] <= sum(sizes[i + 1 :])
        )
        start_index = next(candidates, len(sizes) - 2)
        self._replace_layers(start_index, self._newest_rows(self._layers[start_index:]))

    def expired(self) -> list[Location]:
        """Return the versions that reads no longer need and that the storage owner can safely delete."""
        active_names = {layer.location.name for layer in self._layers}
        older_versions = (
            version
            for number, version in self._versions.started().items()
            if number < self._last_number
        )
        return [
            version for version in older_versions if version.name not in active_names
        ]

    def _newest_rows(self, deltas: list[_Layer]) -> DataFrame:
        delta_df = self.spark.read.parquet(*(layer.location.path for layer in deltas))
        version = regexp_extract(
            "_metadata.file_path", rf"/v(\d+){_CHANGES}[^/]*/[^/]+$", 1
        ).cast("bigint")
        latest_df = delta_df.groupBy(*self.keys).agg(
            max_by(struct(*delta_df.columns), version).alias("row")
        )
        return latest_df.select("row.*")

    def _replace_layers(self, start_index: int, df: DataFrame) -> None:
        """Write ``df`` as a new version that replaces the layers from ``start_index`` onward."""
        self._last_number += 1
        if start_index == 0:
            since, suffix = 0, ""
        elif start_index == len(self._layers):
            since, suffix = self._last_number, _CHANGES
        else:
            since = self._layers[start_index].since
            suffix = f"{_CHANGES}{_SINCE}{self._layers[start_index].since}"
        version = save_with_success_marker(
            df.write.format("parquet"),
            self._versions.numbered(self._last_number, suffix),
        )
        self._layers[start_index:] = [_Layer(version, since)]
