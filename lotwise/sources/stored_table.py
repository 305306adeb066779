"""Parquet tables with atomic, manifest-based commits.

Every write goes to a new folder and is committed by publishing a manifest that lists it. Files are
never overwritten, so a job can read the table it is replacing. A table supports a single writer.
A concurrent writer fails on commit, unless both commit at the same instant on a file system where
rename overwrites the target, such as local disks and object stores.
"""

from collections.abc import Callable, Iterable, Mapping
from dataclasses import asdict, dataclass, field, fields, replace
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from lotwise.operators.lookup import Lookup
from lotwise.runtime import files
from lotwise.runtime.limits import retained_versions
from lotwise.runtime.literals import create_literal_df
from lotwise.runtime.scratch import checkpoint
from lotwise.sources.documents import VersionedDocument

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Small folders are compacted once more than this many writes have produced them.
MAX_SMALL_WRITES = 32
_SMALL_FOLDER_BYTES = 64 * 2**20


@dataclass(frozen=True)
class _Manifest:
    """The folders that make up one version of a table, each with its size in bytes.

    Changes only apply to rows written before them. When rows are added while changes are pending,
    the current folders move to a layer in ``earlier``, along with the replaced partition values.
    """

    version: int = 0
    schema: dict | None = None
    folders: dict[str, int] = field(default_factory=dict)
    change_folders: dict[str, int] = field(default_factory=dict)
    earlier: list[tuple[dict, dict, list]] = field(default_factory=list)
    marks: dict[str, Any] = field(default_factory=dict)

    def layers(self) -> list[tuple[dict, dict, list]]:
        """Return (data folders, change folders, replaced partitions) per layer, oldest first."""
        return [*self.earlier, (self.folders, self.change_folders, [])]


class StoredTable:
    """A table at ``path``, partitioned by the integer column ``partition_by`` if present."""

    def __init__(self, spark: SparkSession, path: str, partition_by: str | None = None):
        self.spark = spark
        self.path = path
        self.partition_by = partition_by
        self._manifests = VersionedDocument(spark, f"{path}/_manifests")
        # The underscore makes a plain Parquet read of ``path`` fail instead of mixing versions.
        self._data = f"{path}/_data"
        self._written: list[files.ManagedFolder] = []

    def version(self) -> int:
        """Return the table version, which starts at 0 and increments with every commit."""
        return self._manifests.version()

    def exists(self) -> bool:
        return self._manifests.exists()

    def read(self) -> DataFrame:
        manifest = self._existing_manifest()
        return self._scan(manifest, manifest.folders)

    def columns(self) -> list[str]:
        return StructType.fromJson(self._existing_manifest().schema).names

    def marks(self) -> dict[str, Any]:
        """Return the source metadata that writers committed atomically with the rows."""
        return self._manifest().marks

    def replace(self, rows: DataFrame, marks: Mapping[str, Any] | None = None) -> None:
        """Overwrite the table with ``rows``."""
        manifest = _Manifest(self.version(), marks=dict(marks or {}))
        self._publish(self._swap(manifest, rows, []))

    def append(self, rows: DataFrame, marks: Mapping[str, Any] | None = None) -> None:
        """Append ``rows``, unless their ``marks`` (e.g. a micro-batch ID) are already committed."""
        manifest = self._manifest()
        marks = dict(marks or {})
        if marks and manifest.marks | marks == manifest.marks:
            return
        manifest = self._swap(replace(manifest, marks=manifest.marks | marks), rows, [])
        self._publish(
            replace(manifest, folders=self._consolidated(manifest, manifest.folders))
        )

    def replace_partitions(
        self,
        rows: DataFrame,
        values: Iterable[int | None],
        marks: Mapping[str, Any] | None = None,
    ) -> None:
        """Overwrite the given partitions with ``rows``, without rewriting other partitions."""
        manifest = self._manifest()
        manifest = replace(manifest, marks=manifest.marks | dict(marks or {}))
        self._publish(self._swap(manifest, rows, list(values)))

    def remove_superseded(self) -> None:
        """Delete the folders written by this instance that no retained version references."""
        if len(self._written) <= retained_versions(self.spark):
            return
        recent_versions = range(self.version(), 0, -1)[: retained_versions(self.spark)]
        referenced_folders = {
            name.partition("/")[0]
            for version in recent_versions
            for folders, change_folders, _ in self._manifest(version).layers()
            for name in folders | change_folders
        }
        for folder in [
            folder for folder in self._written if folder.name not in referenced_folders
        ]:
            folder.remove()
            self._written.remove(folder)

    def partitions_of(self, rows: DataFrame) -> list[int | None]:
        """Return the distinct partition values in ``rows``."""
        return [row[0] for row in rows.select(self.partition_by).distinct().collect()]

    def within(self, rows: DataFrame, values: list[int | None]) -> DataFrame:
        """Filter ``rows`` to the given partitions."""
        return rows.where(self._lies_in(values))

    def _lies_in(self, values: list[int | None]) -> Column:
        partition = col(self.partition_by)
        non_null_match = partition.isNotNull() & partition.isin(
            [v for v in values if v is not None]
        )
        return non_null_match | (partition.isNull() & (None in values))

    def _swap(
        self, manifest: _Manifest, rows: DataFrame, values: list[int | None]
    ) -> _Manifest:
        if manifest.change_folders or manifest.earlier and values:
            current_layer = manifest.folders, manifest.change_folders, values
            earlier_layers = [*manifest.earlier, current_layer]
            manifest = replace(
                manifest, folders={}, change_folders={}, earlier=earlier_layers
            )
        suffixes = tuple(
            f"/{self.partition_by}={_NULL_PARTITION if value is None else value}"
            for value in values
        )
        retained_folders = {
            name: size
            for name, size in manifest.folders.items()
            if not name.endswith(suffixes)
        }
        schema = manifest.schema or rows.schema.jsonValue()
        return replace(
            manifest, schema=schema, folders=retained_folders | self._write(rows)
        )

    def _consolidated(
        self, manifest: _Manifest, folders: dict[str, int]
    ) -> dict[str, int]:
        """Compact small folders when needed, so reads stay fast after many small batches."""
        small_folders = {
            name: size for name, size in folders.items() if size < _SMALL_FOLDER_BYTES
        }
        if len({name.partition("/")[0] for name in small_folders}) <= MAX_SMALL_WRITES:
            return folders
        large_folders = {
            name: size for name, size in folders.items() if name not in small_folders
        }
        return large_folders | self._write(
            self._scan(manifest, small_folders).hint("rebalance")
        )

    def _write(self, rows: DataFrame) -> dict[str, int]:
        self._written.append(
            output_folder := files.ManagedFolder(self.spark, self._data, "write=")
        )
        folder_name = output_folder.name
        path = output_folder.path
        if self.partition_by not in rows.columns:
            rows.write.parquet(path)
            return {folder_name: files.total_size(self.spark, path)}
        rows.write.parquet(path, partitionBy=self.partition_by)
        return {
            f"{folder_name}/{entry.name}": files.total_size(self.spark, entry.path)
            for entry in files.list_folder(self.spark, path)
            if entry.is_folder
        }

    def _scan(self, manifest: _Manifest, folders: dict[str, int]) -> DataFrame:
        schema = StructType.fromJson(manifest.schema)
        if not folders:
            return create_literal_df(self.spark, [], schema)
        reader = self.spark.read.schema(schema).option("basePath", self._data)
        return reader.parquet(*[f"{self._data}/{name}" for name in folders]).select(
            schema.names
        )

    def _manifest(self, version: int | None = None) -> _Manifest:
        try:
            content = self._manifests.read(version)
        except FileNotFoundError:
            return _Manifest()
        known_fields = content.keys() & {item.name for item in fields(_Manifest)}
        return _Manifest(**{name: content[name] for name in known_fields})

    def _existing_manifest(self) -> _Manifest:
        manifest = self._manifest()
        if not manifest.version:
            raise FileNotFoundError(f"No table has been written at {self.path}")
        return manifest

    def _publish(self, manifest: _Manifest) -> None:
        next_manifest = replace(manifest, version=manifest.version + 1)
        self._manifests.publish(asdict(next_manifest), after=manifest.version)


class UpsertTable(StoredTable):
    """A partitioned merge-on-read table whose upsert cost is proportional to the changes.

    Upserts are visible immediately. Changes are stored separately from the base data, and reads
    apply ``merge(rows, changes)`` to the rows with changed keys. The table is compacted once the
    changes exceed a quarter of its size, which limits write amplification however small the
    batches are. ``merge`` must process each ``key`` independently and ignore changes that it has
    already applied, which makes upserts idempotent.
    """

    MAX_CHANGE_SHARE = 0.25

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: str,
        key: str,
        merge: Callable[[DataFrame, DataFrame], DataFrame],
    ):
        super().__init__(spark, path, partition_by)
        self.key = key
        self.merge = merge

    def read(self) -> DataFrame:
        manifest = self._existing_manifest()
        rows = None
        for folders, change_folders, replaced_partitions in manifest.layers():
            added_rows = self._scan(manifest, folders)
            rows = added_rows if rows is None else rows.unionByName(added_rows)
            if change_folders:
                rows = self._changed(rows, self._scan(manifest, change_folders))
            if replaced_partitions:
                rows = rows.where(~self._lies_in(replaced_partitions))
        return rows

    def upsert(self, changes: DataFrame) -> None:
        """Upsert ``changes``, which must match the table schema. The next read includes them."""
        manifest = self._manifest()
        if not manifest.version:
            self.replace(self.merge(changes.limit(0), changes))
            return
        pending_folders = self._consolidated(
            manifest, manifest.change_folders | self._write(changes)
        )
        manifest = replace(manifest, change_folders=pending_folders)
        self._publish(manifest)
        folders, change_folders, _ = _flatten_manifest(manifest)
        if sum(change_folders.values()) > self.MAX_CHANGE_SHARE * sum(folders.values()):
            self.compact()

    def compact(self) -> None:
        """Merge pending changes into the base data, rewriting only the affected partitions."""
        manifest = self._manifest()
        folders, change_folders, replaced_partitions = _flatten_manifest(manifest)
        if not change_folders:
            return
        changes = self._scan(manifest, change_folders)
        matched_rows = self._keys_of(changes).attach(
            self._scan(manifest, folders), [self.key], "left_semi", match_nulls=True
        )
        affected_partitions = [
            *self.partitions_of(matched_rows.unionByName(changes)),
            *replaced_partitions,
        ]
        base_manifest = replace(
            manifest, folders=folders, change_folders={}, earlier=[]
        )
        self._publish(
            self._swap(
                base_manifest,
                self.within(self.read(), affected_partitions),
                affected_partitions,
            )
        )

    def _changed(self, rows: DataFrame, changes: DataFrame) -> DataFrame:
        """Merge ``changes`` into the rows with matching keys, leaving other rows unchanged."""
        changed_keys = self._keys_of(changes)
        matched_rows, unmatched_rows = (
            changed_keys.attach(rows, [self.key], join_type, match_nulls=True)
            for join_type in ("left_semi", "left_anti")
        )
        return unmatched_rows.unionByName(self.merge(checkpoint(matched_rows), changes))

    def _keys_of(self, changes: DataFrame) -> Lookup:
        return Lookup.of(changes.select(self.key).distinct())


def _flatten_manifest(
    manifest: _Manifest,
) -> tuple[dict[str, int], dict[str, int], list[int | None]]:
    """Return the data folders, change folders and replaced partitions across all layers."""
    all_folders = {}
    all_change_folders = {}
    all_replaced_partitions = []
    for folders, change_folders, replaced_partitions in manifest.layers():
        all_folders |= folders
        all_change_folders |= change_folders
        all_replaced_partitions += replaced_partitions
    return all_folders, all_change_folders, all_replaced_partitions
