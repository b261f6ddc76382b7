"""Versioned Parquet tables with snapshot isolation for readers and crash-safe commits.

Each commit writes a new ``version=<n>`` folder, followed by a small manifest listing the current data folders.
Readers see the previous version until the manifest is published. A table supports one writer at a time.

The latest ``keep`` manifests are retained, along with every folder they reference. After each commit, a writer
deletes any folders it created that are no longer referenced. It never deletes data written by earlier runs:
:meth:`VersionedTable.unreachable` lists these orphaned folders for the table's owner to clean up.
"""

import json
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import islice
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from tallynet.operators.joins import null_safe_join
from tallynet.sources.filesystem import Storage
from tallynet.sources.folders import read_folders, write_folder

_MANIFEST_FILE = "_manifest.json"
_VERSION_PREFIX = "version="
RETAINED_VERSIONS = 8


class VersionedTable:
    """Base class for tables versioned through manifests.

    ``note`` is arbitrary JSON commit metadata, typically identifying the input that was applied. A DataFrame read
    from the table stays valid for ``keep - 1`` further commits, or indefinitely if ``keep`` is ``None``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keep: int | None = RETAINED_VERSIONS,
    ):
        if keep is not None and keep < 2:
            raise ValueError(
                "a table keeps at least two versions, so that an update can be read past"
            )
        self.spark = spark
        self.path = path
        self.schema = schema
        self.columns = StructType.fromDDL(schema).names
        self.keep = keep
        self._storage = Storage(spark)
        self._written: dict[int, set[str]] = {}

    @property
    def note(self) -> Any:
        """The metadata of the latest commit, or ``None`` for a new table."""
        return self._manifest()["note"]

    def unreachable(self) -> list[str]:
        """List orphaned folders that no retained version references, excluding any in-progress write."""
        manifests, orphaned_paths = self._kept(), []
        referenced = self._needed(manifests)
        for version in (
            v for v in self._versions() if manifests and v < manifests[0]["version"]
        ):
            folder = self._folder(version)
            if version not in referenced:
                orphaned_paths.append(folder)
            elif "" not in referenced[version]:
                partitions = {
                    name for name in self._storage.names(folder) if "=" in name
                }
                orphaned_paths += [
                    f"{folder}/{name}" for name in partitions - referenced[version]
                ]
        return sorted(orphaned_paths)

    def _folder(self, version: int | str) -> str:
        return f"{self.path}/{_VERSION_PREFIX}{version}"

    def _versions(self) -> list[int]:
        names = self._storage.names(self.path)
        return sorted(
            (
                int(name.removeprefix(_VERSION_PREFIX))
                for name in names
                if name.startswith(_VERSION_PREFIX)
            ),
            reverse=True,
        )

    def _manifests(self) -> Iterator[dict[str, Any]]:
        """Iterate over the published manifests, newest first."""
        paths = (
            f"{self._folder(version)}/{_MANIFEST_FILE}" for version in self._versions()
        )
        return (
            json.loads(self._storage.read_text(path))
            for path in paths
            if self._storage.exists(path)
        )

    def _manifest(self) -> dict[str, Any]:
        return next(self._manifests(), {"version": 0, "folders": {}, "note": None})

    def _kept(self) -> list[dict[str, Any]]:
        return list(islice(self._manifests(), self.keep))

    @staticmethod
    def _named(folders: dict[str, int]) -> set[tuple[int, str]]:
        """Return ``(version, partition)`` for each folder in a manifest. An empty name denotes the whole version."""
        return {(version, name) for name, version in folders.items()}

    def _needed(self, manifests: list[dict[str, Any]]) -> dict[int, set[str]]:
        """Map each version that contains or is referenced by one of the manifests to its referenced partitions."""
        referenced = {manifest["version"]: set() for manifest in manifests}
        for manifest in manifests:
            for version, name in self._named(manifest["folders"]):
                referenced.setdefault(version, set()).add(name)
        return referenced

    def _publish(
        self,
        version: int,
        folders: dict[str, int],
        note: Any,
        written_partitions: Iterable[str],
    ) -> None:
        manifest = {"version": version, "folders": folders, "note": note}
        self._storage.publish_text(
            f"{self._folder(version)}/{_MANIFEST_FILE}", json.dumps(manifest)
        )
        self._written[version] = set(written_partitions)
        if self.keep is not None and len(self._written) > self.keep:
            self._expire()

    def _expire(self) -> None:
        """Delete this writer's folders that no retained version references. An interruption only leaves orphans."""
        referenced = self._needed(self._kept())
        for version in list(self._written):
            if version not in referenced:
                self._storage.delete(self._folder(version))
                del self._written[version]
                continue
            for name in self._written[version] - referenced[version]:
                self._storage.delete(f"{self._folder(version)}/{name}")
            self._written[version] &= referenced[version]


class ChangeLog(VersionedTable):
    """A merge-on-read table: updates append only their changes, and ``resolve`` reduces each key to its current row.

    Once there are ``max_segments`` segments, the newest ones of similar total size are compacted into one. Each row
    is therefore rewritten a logarithmic number of times, and a small update never rewrites a large old segment.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        resolve: Callable[[DataFrame], DataFrame],
        max_segments: int = 16,
        keep: int | None = RETAINED_VERSIONS,
    ):
        super().__init__(spark, path, schema, keep)
        self.resolve = resolve
        self.max_segments = max_segments

    def changes(self) -> DataFrame:
        """Return all change records, unmerged. Files are sorted by the first column, so filters on it skip most data."""
        return self._segments(self._manifest()["folders"])

    def read(self) -> DataFrame:
        """Return the current row for each key."""
        return self.resolve(self.changes())

    def add(self, changes_df: DataFrame, note: Any) -> None:
        previous_manifest = self._manifest()
        segment_sizes = previous_manifest["folders"]
        if len(segment_sizes) >= self.max_segments:
            to_compact = dict([segment_sizes.popitem()])
            while segment_sizes and (
                len(to_compact) == 1
                or next(reversed(segment_sizes.values()))
                <= 2 * sum(to_compact.values())
            ):
                to_compact.update([segment_sizes.popitem()])
            self._append(
                self.resolve(self._segments(to_compact)),
                previous_manifest | {"folders": segment_sizes},
            )
        self._append(changes_df, self._manifest() | {"note": note})

    def _segments(self, versions: Iterable[str]) -> DataFrame:
        return read_folders(
            self.spark,
            self.schema,
            self.path,
            [self._folder(version) for version in versions],
        )

    def _append(self, rows: DataFrame, manifest: dict[str, Any]) -> None:
        version = manifest["version"] + 1
        write_folder(
            rows.select(self.columns).sortWithinPartitions(self.columns[0]),
            self._folder(version),
        )
        segment_sizes = manifest["folders"] | {
            str(version): self._storage.size(self._folder(version))
        }
        self._publish(version, segment_sizes, manifest["note"], [""])

    @staticmethod
    def _named(folders: dict[str, int]) -> set[tuple[int, str]]:
        return {(int(version), "") for version in folders}


class SnapshotTable(VersionedTable):
    """A copy-on-write table: updates rewrite the affected partitions, so reads require no merging."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition: str | None = None,
        keep: int | None = RETAINED_VERSIONS,
    ):
        super().__init__(spark, path, schema, keep)
        self.partition = partition

    def read(self) -> DataFrame:
        """Return the current snapshot. Later commits do not change the returned DataFrame."""
        folders = [
            f"{self._folder(version)}/{name}"
            for name, version in self._manifest()["folders"].items()
        ]
        return read_folders(self.spark, self.schema, self.path, folders)

    def touched_by(self, changes_df: DataFrame) -> DataFrame:
        """Return the current rows of the partitions affected by ``changes_df``."""
        if not self.partition:
            return self.read()
        partition_values = [
            value for (value,) in changes_df.select(self.partition).distinct().collect()
        ]
        return self.read().where(col(self.partition).isin(partition_values))

    def commit(self, rows: DataFrame, note: Any) -> None:
        """Overwrite the partitions present in ``rows``, or the whole table if it is unpartitioned."""
        previous_manifest = self._manifest()
        version = previous_manifest["version"] + 1
        folder = self._folder(version)
        write_folder(
            rows.select(self.columns),
            folder,
            [self.partition] if self.partition else [],
        )
        written_partitions = [""]
        if self.partition:
            written_partitions = [
                name
                for name in self._storage.names(folder)
                if name.startswith(f"{self.partition}=")
            ]
        self._publish(
            version,
            previous_manifest["folders"] | dict.fromkeys(written_partitions, version),
            note,
            written_partitions,
        )

    def upsert(self, changes_df: DataFrame, key: Sequence[str], note: Any) -> None:
        """Insert the rows of ``changes_df``, replacing existing rows with the same key."""
        unchanged_df = null_safe_join(
            self.touched_by(changes_df), changes_df.select(*key), key, "left_anti"
        )
        self.commit(unchanged_df.unionByName(changes_df), note)

    def add(self, changes_df: DataFrame, key: Sequence[str], note: Any) -> None:
        """Increment the non-key columns of existing rows by the values in ``changes_df``, inserting new keys."""
        sum_exprs = (
            F.sum(name).alias(name) for name in self.columns if name not in key
        )
        self.commit(
            self.touched_by(changes_df)
            .unionByName(changes_df)
            .groupBy(*key)
            .agg(*sum_exprs),
            note,
        )
