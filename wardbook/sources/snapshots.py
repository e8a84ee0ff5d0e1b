"""Snapshot-based table storage with atomic multi-table commits.

Spark cannot atomically replace several Parquet folders or overwrite a folder it is reading. A job
therefore writes new subfolders and then publishes a small manifest that lists the subfolders and
individual files of each table::

    <root>/_snapshots/0000000002.json
    <root>/billing/v1-3f9c0a1b/part-....parquet
    <root>/billing/v2-77d0e4c2/part-....parquet

A table consists only of the files in the manifest, so a job that stops before publishing has no
visible effect. This module never deletes data; `superseded` lists what a retention job may remove.
A single writer is assumed: if another writer has committed first, publishing fails with a
conflict.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Mapping
from dataclasses import asdict, dataclass, field, replace
from typing import Any
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from wardbook.operators.joins import pruned_semi_join
from wardbook.operators.layout import cluster_by
from wardbook.operators.merge import Merge
from wardbook.session import map_concurrently
from wardbook.sources.files import Folder
from wardbook.sources.tables import FORMATS, read_files

# Keeps each file small enough for one task, regardless of the source partition's size.
_MAX_FILE_ROWS = 5_000_000


@dataclass(frozen=True)
class CreateEmpty:
    """Create an empty table from a DDL schema string such as `"id bigint, day date"`."""

    ddl: str


@dataclass(frozen=True)
class Replace:
    """Overwrite the table with `rows`.

    `sorted_by` declares that the rows are already clustered by these columns. If omitted, the rows
    are clustered by the table's existing sort columns, if any.
    """

    rows: DataFrame
    file_format: str = "parquet"
    sorted_by: list[str] = field(default_factory=list)


@dataclass(frozen=True)
class Append:
    """Append `rows` to the table without rewriting existing files."""

    rows: DataFrame


@dataclass(frozen=True)
class Link:
    """Register external Parquet files as the table. The files are never modified."""

    path: str
    schema: StructType


Write = CreateEmpty | Replace | Append | Merge | Link


@dataclass(frozen=True)
class TableFiles:
    """A table's manifest entry. Paths are relative to the root, except for linked files."""

    schema: dict[str, Any]
    parts: list[str] = field(default_factory=list)
    file_format: str = "parquet"
    sorted_by: list[str] = field(default_factory=list)


@dataclass(frozen=True)
class Snapshot:
    """One version of a folder's tables, with the progress markers (`marks`) jobs resume from."""

    spark: SparkSession
    root: str
    version: int = 0
    tables: Mapping[str, TableFiles] = field(default_factory=dict)
    marks: Mapping[str, Any] = field(default_factory=dict)

    @classmethod
    def latest(cls, spark: SparkSession, root: str) -> Snapshot:
        """Load the latest snapshot under `root`, or return an empty one if there is none."""
        empty_snapshot = cls(spark, root)
        manifest_names = empty_snapshot._history().names()
        return (
            empty_snapshot._load(manifest_names[-1])
            if manifest_names
            else empty_snapshot
        )

    def refreshed(self) -> Snapshot:
        """Return the latest snapshot by probing newer versions instead of listing the history."""
        history, version = self._history(), self.version
        while history.has(_snapshot_file_name(version + 1)):
            version += 1
        return (
            self
            if version == self.version
            else self._load(_snapshot_file_name(version))
        )

    def emptied(self) -> Snapshot:
        """Return a copy without tables or markers, so that its next commit replaces everything."""
        return replace(self, tables={}, marks={})

    def __contains__(self, name: str) -> bool:
        return name in self.tables

    def is_compact(self, name: str) -> bool:
        """Return whether a table has at most one part, i.e. its files come from a single write."""
        return len(self.tables[name].parts) <= 1

    def folders(self, name: str) -> list[str]:
        """Return the paths of a table's subfolders and individual files, for external tools."""
        return self._located(self.tables[name].parts)

    def read(self, name: str) -> DataFrame:
        """Read a table as of this snapshot."""
        if name not in self:
            raise KeyError(f"{self.root} holds no table {name}")
        entry = self.tables[name]
        schema = StructType.fromJson(entry.schema)
        return read_files(self.spark, self.folders(name), schema, entry.file_format)

    def commit(
        self, writes: Mapping[str, Write], marks: Mapping[str, Any] | None = None
    ) -> Snapshot:
        """Stage `writes` and publish them atomically with `marks`."""
        return self.publish(self.write(writes), marks)

    def write(self, writes: Mapping[str, Write]) -> dict[str, TableFiles]:
        """Stage `writes` concurrently. The new files are not visible to readers until published."""
        entries = map_concurrently(
            self.spark, lambda name: self._write(name, writes[name]), writes
        )
        return dict(zip(writes, entries))

    def preview(self, staged: Mapping[str, TableFiles]) -> Snapshot:
        """Return the snapshot that publishing `staged` would produce, for pre-commit validation."""
        return replace(self, version=self.version + 1, tables={**self.tables, **staged})

    def publish(
        self, staged: Mapping[str, TableFiles], marks: Mapping[str, Any] | None = None
    ) -> Snapshot:
        """Publish `staged` and `marks` atomically. Return this snapshot if nothing changed."""
        next_snapshot = replace(
            self.preview(staged), marks={**self.marks, **(marks or {})}
        )
        if (next_snapshot.tables, next_snapshot.marks) == (self.tables, self.marks):
            return self
        tables = {name: asdict(entry) for name, entry in next_snapshot.tables.items()}
        manifest = {
            "version": next_snapshot.version,
            "tables": tables,
            "marks": next_snapshot.marks,
        }
        self._history().create(
            _snapshot_file_name(next_snapshot.version), json.dumps(manifest)
        )
        return next_snapshot

    def superseded(self) -> list[str]:
        """List unreferenced subfolders and files left by earlier snapshots or aborted jobs."""
        unreferenced = []
        for name, entry in self.tables.items():
            referenced = set(entry.parts)
            partially_referenced = {part.rpartition("/")[0] for part in referenced}
            for subfolder in Folder(self.spark, f"{self.root}/{name}").names():
                part_version = subfolder.removeprefix("v").partition("-")[0]
                part = f"{name}/{subfolder}"
                if part in partially_referenced:
                    files = Folder(self.spark, f"{self.root}/{part}").names()
                    unreferenced += sorted(
                        {f"{part}/{f}" for f in files if f[0] != "_"} - referenced
                    )
                elif part not in referenced and part_version.isdigit():
                    unreferenced += [part] if int(part_version) <= self.version else []
        return self._located(unreferenced)

    def _write(self, name: str, write: Write) -> TableFiles:
        match write:
            case CreateEmpty(ddl):
                return TableFiles(StructType.fromDDL(ddl).jsonValue())
            case Link(path, schema):
                return TableFiles(schema.jsonValue(), [Folder(self.spark, path).uri])
            case Append(df) if name in self:
                return self._append(name, df)
            case Append(df):
                return self._replace(name, Replace(df))
            case Merge():
                return self._merge(name, write)
        return self._replace(name, write)

    def _replace(self, name: str, write: Replace) -> TableFiles:
        df, sort_keys = write.rows, write.sorted_by
        if (
            not sort_keys
            and name in self
            and (sort_keys := self.tables[name].sorted_by)
        ):
            df = cluster_by(df, sort_keys)
        part = self._save(name, df, write.file_format)
        return TableFiles(
            df.schema.toNullable().jsonValue(), [part], write.file_format, sort_keys
        )

    def _append(self, name: str, df: DataFrame) -> TableFiles:
        entry = self.tables[name]
        if df.isEmpty():
            return entry
        return replace(
            entry, parts=[*entry.parts, self._save(name, df, entry.file_format)]
        )

    def _merge(self, name: str, merge: Merge) -> TableFiles:
        """Apply a copy-on-write merge: rewrite files with matching keys and retain the rest."""
        entry = self.tables[name]
        target_df = self.read(name)
        files = [
            _strip_scheme_and_host(unquote(file)) for file in target_df.inputFiles()
        ]
        has_upserts = merge.rows is not None and not merge.rows.isEmpty()
        if not files or (has_upserts and len(files) == 1):
            affected_files = set(files)
        else:
            file_keys_df = target_df.select(*merge.keys.columns, "_metadata.file_path")
            matched_df = (
                pruned_semi_join(file_keys_df, merge.keys)
                .select("file_path")
                .distinct()
            )
            affected_files = {
                _strip_scheme_and_host(unquote(file))
                for (file,) in matched_df.collect()
            }
        if not affected_files and not has_upserts:
            return entry
        retained, stale = self._without_files(entry.parts, files, affected_files)
        merged_df = merge(
            read_files(
                self.spark, self._located(stale), target_df.schema, entry.file_format
            )
        )
        part = self._save(
            name, cluster_by(merged_df, entry.sorted_by), entry.file_format
        )
        return replace(entry, parts=[*retained, part])

    def _without_files(
        self, parts: list[str], files: list[str], affected_files: set[str]
    ) -> tuple[list[str], list[str]]:
        """Split `parts` into retained and stale paths, expanding affected folders into files."""
        root = Folder(self.spark, self.root).uri
        parts_by_path = {
            _strip_scheme_and_host(part if ":/" in part else f"{root}/{part}"): part
            for part in parts
        }
        if not affected_files <= set(files):
            raise RuntimeError(
                f"rows were read from unlisted files: {affected_files - set(files)}"
            )

        def find_part_path(path: str) -> str:
            return (
                path
                if path in parts_by_path
                else find_part_path(path.rpartition("/")[0])
            )

        affected_parts = set(map(find_part_path, affected_files))
        retained = {}
        stale = {}
        for path in files:
            part = parts_by_path[part_path := find_part_path(path)]
            part += path.removeprefix(part_path) if part_path in affected_parts else ""
            (stale if path in affected_files else retained)[part] = None
        return list(retained), list(stale)

    def _save(self, name: str, df: DataFrame, file_format: str) -> str:
        part = f"{name}/v{self.version + 1}-{uuid.uuid4().hex[:8]}"
        writer = df.write.options(
            maxRecordsPerFile=_MAX_FILE_ROWS, **FORMATS[file_format]
        )
        writer.save(f"{self.root}/{part}", file_format)
        return part

    def _load(self, file_name: str) -> Snapshot:
        manifest = json.loads(self._history().read(file_name))
        tables = {
            name: TableFiles(**entry) for name, entry in manifest["tables"].items()
        }
        return replace(
            self, version=manifest["version"], tables=tables, marks=manifest["marks"]
        )

    def _history(self) -> Folder:
        return Folder(self.spark, f"{self.root}/_snapshots")

    def _located(self, parts: list[str]) -> list[str]:
        return [part if ":/" in part else f"{self.root}/{part}" for part in parts]


def _snapshot_file_name(version: int) -> str:
    return f"{version:010d}.json"


def _strip_scheme_and_host(location: str) -> str:
    """Strip the URI scheme and host, which Spark does not format consistently."""
    return re.sub(r"\A[\w+.-]+:(//[^/]*)?", "", location)
