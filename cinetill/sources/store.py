"""A versioned table store with atomic multi-table commits.

Parquet directories cannot be updated in place, and writing several is not atomic. A store is
therefore append-only: new data goes to ``tables/<name>/<unique id>``, and one small manifest in
``versions/`` then commits all of it at once. A job that fails midway leaves the latest version
intact, and every earlier version stays readable. A store supports only one writer at a time.

A small change writes only its own rows, as a new part of the table. Parts are compacted once the
newer ones together are as large as the part before them. A table therefore has a logarithmic
number of parts, and is fully rewritten only after the accumulated changes reach its own size.
"""

import json
import re
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinetill.plans.joins import to_key_list, lookup_join, union_all, anti_join
from cinetill.plans.lineage import new_shared_path, materialize, temporary_results
from cinetill.plans.narrowing import filter_by_keys
from cinetill.schemas import SCHEMAS
from cinetill.session import force_skew_join_optimization
from cinetill.sources import files
from cinetill.sources.changes import (
    TOMBSTONE_COLUMN,
    Append,
    Change,
    Replace,
    ReplacePartitions,
    Upsert,
)


@dataclass(frozen=True)
class TableFiles:
    """A table's file layout: base ``folders``, plus ``patches`` merged in order by ``key`` on read.

    ``moved`` maps overwritten partitions to their new directories. ``job`` names the job that
    derived the table from another shop's tables, provided nothing has modified it since.
    """

    schema: str
    folders: list[str]
    format: str = "parquet"
    partition_by: list[str] = field(default_factory=list)
    key: list[str] = field(default_factory=list)
    patches: list[str] = field(default_factory=list)
    moved: dict[str, str] = field(default_factory=dict)
    job: str | None = None

    def relocated(self, map_path: Callable[[str], str]) -> "TableFiles":
        return replace(
            self,
            folders=[*map(map_path, self.folders)],
            patches=[*map(map_path, self.patches)],
            moved={value: map_path(folder) for value, folder in self.moved.items()},
        )


@dataclass(frozen=True)
class _WritePlan:
    """A pending write of ``content`` to a new ``folder``; ``result`` is the new file layout."""

    content: Replace
    folder: str
    result: TableFiles

    def write(self) -> None:
        writer = self.content.rows.write.partitionBy(*self.content.partition_by)
        writer.option("ignoreNullFields", False).save(self.folder, self.content.format)


@dataclass(frozen=True)
class Snapshot:
    """One version of a set of tables. ``snapshot[name]`` reads a table.

    ``progress`` holds the checkpoint metadata that resumable jobs published with this version.
    A branch also tracks its ``job`` and, in ``held``, the tables that already exist in its target.
    """

    spark: SparkSession
    root: str
    tables: Mapping[str, TableFiles]
    version: int = 0
    progress: Mapping[str, Any] = field(default_factory=dict)
    job: str | None = None
    held: Mapping[str, TableFiles] = field(default_factory=dict)

    def __contains__(self, name: str) -> bool:
        return name in self.tables

    def __iter__(self) -> Iterator[str]:
        return iter(self.tables)

    def __getitem__(self, name: str) -> DataFrame:
        return self._rows(self.tables[name])

    def read(self, *names: str) -> list[DataFrame]:
        """Read several tables."""
        return [self[name] for name in names]

    def branch(self, out_dir: str | None, job: str = "unnamed") -> "Snapshot":
        """Read from this snapshot but publish to ``out_dir``, by default a new shared directory.

        Existing tables in the target are preserved. A job may overwrite its own earlier output,
        but changes to tables from any other writer are rejected to prevent data loss.
        """
        target = open_store(self.spark, out_dir)
        if target.root == self.root:
            return self
        existing_tables = {
            name: table for name, table in target.tables.items() if target._owns(table)
        }
        return replace(target, tables=self.tables, job=job, held=existing_tables)

    def resume(self, out_dir: str | None, *extra_tables: str) -> "Snapshot":
        """Resume from the latest version in ``out_dir``, or initialize it from this shop's tables.

        A new store inherits tables added by jobs only if they are listed in ``extra_tables``.
        """
        target = open_store(self.spark, out_dir)
        if target.version:
            return target
        names = {*SCHEMAS, *extra_tables}
        return replace(
            target, tables={n: t for n, t in self.tables.items() if n in names}
        )

    def stage(self, changes: Mapping[str, Change]) -> "Snapshot":
        """Write changes and return an uncommitted snapshot that other readers cannot see yet.

        A plain DataFrame overwrites its table. The first change to an external table copies it
        into the store; after that, appends, upserts and updates write only their own rows.
        """
        if conflicts := [
            n
            for n, table in self.held.items()
            if n in changes and table.job != self.job
        ]:
            raise ValueError(
                f"{self.root} already holds other changes to {', '.join(conflicts)}. "
                "To go on from them, use it as the data folder too."
            )
        with temporary_results(self.spark):
            plans = {name: self._plan(name, change) for name, change in changes.items()}
            files.run_concurrently(self.spark, [plan.write for plan in plans.values()])
        staged_tables = {
            name: replace(plan.result, job=self.job) for name, plan in plans.items()
        }
        retained_tables = {
            name: table
            for name, table in self.held.items()
            if name not in staged_tables
        }
        return replace(
            self, tables={**self.tables, **staged_tables}, held=retained_tables
        )

    def publish(self, changes: Mapping[str, Change], **progress: Any) -> "Snapshot":
        """Stage changes, then atomically commit everything staged as the next version."""
        staged = self.stage(changes)
        tables = {**staged.tables, **staged.held}
        progress = {**self.progress, **progress}
        published = Snapshot(self.spark, self.root, tables, self.version + 1, progress)
        _write_manifest(published)
        return published

    def _owns(self, table: TableFiles) -> bool:
        return all(path.startswith(f"{self.root}/") for path in table.folders)

    def _rows(self, table: TableFiles) -> DataFrame:
        reader = self.spark.read.format(table.format).schema(table.schema)
        df = reader.load(table.folders)
        if table.moved:
            partition_col = F.col(table.partition_by[0])
            df = df.filter(~partition_col.isin(*table.moved))
            for folder in dict.fromkeys(table.moved.values()):
                values = [
                    value for value in table.moved if table.moved[value] == folder
                ]
                df = df.unionByName(
                    reader.load(folder).filter(partition_col.isin(values))
                )
        if table.patches:
            patches = self._patches(table, table.patches)
            upserts = (
                _merge_patches(patches, table.key)
                .filter(~F.col(TOMBSTONE_COLUMN))
                .select(df.columns)
            )
            df = upserts.unionByName(anti_join(df, union_all(patches), table.key))
        return df

    def _patches(self, table: TableFiles, folders: Sequence[str]) -> list[DataFrame]:
        reader = self.spark.read.schema(f"{table.schema}, {TOMBSTONE_COLUMN} boolean")
        return [reader.parquet(folder) for folder in folders]

    def _plan(self, name: str, change: Change) -> _WritePlan:
        """Plan a change as either an incremental write or a full table rewrite."""
        folder = f"{self.root}/tables/{name}/{uuid4().hex}"
        table = self.tables.get(name)
        if isinstance(change, ReplacePartitions) and self._owns(table):
            content = Replace(change.rows, table.format, table.partition_by)
            partition_folders = table.moved | dict.fromkeys(change.values, folder)
            return _WritePlan(content, folder, replace(table, moved=partition_folders))
        if isinstance(change, DataFrame):
            change = Replace(change)
        elif isinstance(change, ReplacePartitions):
            unchanged_df = self._rows(table).filter(
                ~F.col(table.partition_by[0]).isin(*change.values)
            )
            change = Replace(
                unchanged_df.unionByName(change.rows), table.format, table.partition_by
            )
        elif table is None and not isinstance(change, Replace):
            change = Replace(change.applied_to(change.rows.limit(0)))
        elif not isinstance(change, Replace):
            current_df = self._rows(table)
            merged_df = change.applied_to(current_df)
            if (
                self._owns(table)
                and not table.partition_by
                and merged_df.dtypes == current_df.dtypes
            ):
                if isinstance(change, Append) and not table.patches:
                    return self._added_folder(table, change, folder)
                if plan := self._added_patch(table, change, folder):
                    return plan
            change = Replace(merged_df, table.format, table.partition_by)
        schema = change.rows.schema.toNullable().toDDL()
        result = TableFiles(schema, [folder], change.format, list(change.partition_by))
        return _WritePlan(change, folder, result)

    def _added_folder(
        self, table: TableFiles, change: Append, folder: str
    ) -> _WritePlan:
        num_retained = _count_compacted_parts(
            [files.get_size_bytes(self.spark, part) for part in table.folders]
        )
        to_compact = replace(table, folders=table.folders[num_retained:])
        existing_df = (
            self._rows(to_compact) if to_compact.folders else self._rows(table).limit(0)
        )
        content = Replace(change.applied_to(existing_df), table.format)
        return _WritePlan(
            content,
            folder,
            replace(table, folders=[*table.folders[:num_retained], folder]),
        )

    def _added_patch(
        self, table: TableFiles, change: Change, folder: str
    ) -> _WritePlan | None:
        """Plan a patch write.

        Return None if its key differs from the existing patches' key or a full compaction is due.
        """
        key = table.key if isinstance(change, Append) else to_key_list(change.key)
        base_size = sum(
            files.get_size_bytes(self.spark, part) for part in table.folders
        )
        num_retained = (
            _count_compacted_parts(
                [
                    base_size,
                    *(files.get_size_bytes(self.spark, part) for part in table.patches),
                ]
            )
            - 1
        )
        if num_retained < 0 or (table.patches and table.key != key):
            return None
        current_df = self._rows(table)
        change = replace(change, rows=materialize(change.rows))
        if isinstance(change, Append):
            change = Upsert(
                change.applied_to(filter_by_keys(current_df, change.rows, key)), key
            )
        patches = [
            *self._patches(table, table.patches[num_retained:]),
            change.as_patch(current_df),
        ]
        result = replace(
            table, key=key, patches=[*table.patches[:num_retained], folder]
        )
        return _WritePlan(Replace(_merge_patches(patches, key)), folder, result)


# Any object that supports looking up a table by name.
Tables = Snapshot | Mapping[str, DataFrame]


def load_tables(spark: SparkSession, path: str, version: int | None = None) -> Snapshot:
    """Load the shop from a store's latest or given version, or from ``<table>.parquet`` files."""
    store = open_store(spark, path, version)
    if store.version:
        return store
    parquet_tables = {
        n: TableFiles(schema, [f"{store.root}/{n}.parquet"])
        for n, schema in SCHEMAS.items()
    }
    return replace(store, tables=parquet_tables)


def open_store(
    spark: SparkSession, path: str | None, version: int | None = None
) -> Snapshot:
    """Open the store at ``path``, or in a new shared directory if no path is given.

    A store is empty until its first version is published.
    """
    force_skew_join_optimization(spark)
    root = files.qualify_path(spark, path or new_shared_path(spark, "store"))
    if version is None:
        names = files.list_names(spark, f"{root}/versions")
        version = max(
            (int(n[:-5]) for n in names if re.fullmatch(r"\d+\.json", n)), default=0
        )
    return (
        _read_manifest(spark, root, version) if version else Snapshot(spark, root, {})
    )


def _count_compacted_parts(sizes: Sequence[int]) -> int:
    """Count the leading parts that are each larger than all subsequent parts combined."""
    return next(
        (i for i, size in enumerate(sizes) if size <= sum(sizes[i + 1 :])), len(sizes)
    )


def _merge_patches(patches: Sequence[DataFrame], key: list[str]) -> DataFrame:
    """Keep each key's rows from the latest patch containing it, and all rows with a null key."""
    if len(patches) == 1:
        return patches[0]
    combined_df = union_all(
        patch.withColumn("_patch", F.lit(i)) for i, patch in enumerate(patches)
    )
    last_patch_by_key = combined_df.groupBy(key).agg(F.max("_patch").alias("_last"))
    latest_df = lookup_join(combined_df, last_patch_by_key, key, "left").filter(
        "_last is null or _patch = _last"
    )
    return latest_df.select(patches[0].columns)


def _manifest_path(root: str, version: int) -> str:
    return f"{root}/versions/{version:08d}.json"


def _write_manifest(snapshot: Snapshot) -> None:
    # Paths inside the store are saved relative to its root so that the store can be moved.
    def to_relative_path(folder: str) -> str:
        is_under_root = folder.startswith(f"{snapshot.root}/")
        return "." + folder.removeprefix(snapshot.root) if is_under_root else folder

    tables = {
        name: asdict(table.relocated(to_relative_path))
        for name, table in snapshot.tables.items()
    }
    manifest = json.dumps({"tables": tables, "progress": snapshot.progress}, indent=2)
    files.create_text_atomically(
        snapshot.spark, _manifest_path(snapshot.root, snapshot.version), manifest
    )


def _read_manifest(spark: SparkSession, root: str, version: int) -> Snapshot:
    def to_absolute_path(folder: str) -> str:
        return root + folder[1:] if folder.startswith("./") else folder

    manifest = json.loads(files.read_text(spark, _manifest_path(root, version)))
    tables = {
        name: TableFiles(**t).relocated(to_absolute_path)
        for name, t in manifest["tables"].items()
    }
    return Snapshot(spark, root, tables, version, manifest["progress"])
