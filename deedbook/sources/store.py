"""Output tables with atomic multi-table commits.

Each write is a regular Spark write to a new directory. Once all writes in a job step finish, a small
JSON manifest is added that lists the directories making up each table. A job that fails before then
leaves no changes visible to readers, so it is safe to retry. Existing files are never overwritten or
deleted.

Tables for external tools that cannot read manifests are *published*: after the commit, the new directory
is moved to the fixed path ``<store>/<table>`` and the previous one is archived under ``_generations``.
"""

from __future__ import annotations

import copy
import json
import uuid
from collections.abc import Collection, Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from deedbook.sources.filesystem import Location

# A file format consists of a Spark data source name and its options.
PARQUET_OPTIONS = {"format": "parquet"}
JSON_LINES_OPTIONS = {"format": "json", "ignoreNullFields": "false"}

PARTITION = "part"
UNPARTITIONED = ""
_GENERATIONS_FOLDER = "_generations"


class Store:
    """A snapshot of the tables under a root directory, as of opening or this instance's last commit.

    Only one writer is supported at a time; on a commit conflict, the stale writer fails without publishing.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.root = Location(spark, path)
        self._manifests = self.root / "_manifests"
        manifest_files = [
            name for name in self._manifests.children() if name.endswith(".json")
        ]
        self._manifest = {"version": 0, "tables": {}, "applied": {}}
        if manifest_files:
            self._manifest = json.loads(
                (self._manifests / manifest_files[-1]).read_text()
            )

    def __contains__(self, table: str) -> bool:
        return table in self._manifest["tables"]

    def has_applied(self, source: str, batch_id: int = 0) -> bool:
        """Return whether this batch of ``source``, or a later one, has been committed."""
        return self._manifest["applied"].get(source, -1) >= batch_id

    def applied_sources(self, prefix: str) -> list[str]:
        """Return the applied source names that start with ``prefix``, with the prefix removed."""
        return [
            name.removeprefix(prefix)
            for name in self._manifest["applied"]
            if name.startswith(prefix)
        ]

    def file_format(self, table: str) -> dict[str, str]:
        return self._entry(table)["file_format"]

    def schema(self, table: str) -> StructType:
        return StructType.fromJson(self._entry(table)["schema"])

    def partitions(self, table: str) -> set[str]:
        """Return the names of the partitions of ``table`` that contain files."""
        return set(self._entry(table)["folders"])

    def folders(
        self, table: str, partitions: Collection[str] | None = None
    ) -> list[str]:
        """Return the directory and file paths that make up the table or the given partitions."""
        entry = self._entry(table)
        if self._awaits_move(entry):
            return [(self.root / entry["generation"]).path]
        return _get_partition_paths(self.root, entry, partitions)

    def read(self, table: str, partitions: Collection[str] | None = None) -> DataFrame:
        """Read ``table`` or the given partitions. Later commits affect the result only for published tables."""
        paths = self.folders(table, partitions)
        return _read(self.spark, paths, self.schema(table), self.file_format(table))

    def read_with_partition(self, table: str, partitions: Collection[str]) -> DataFrame:
        """Read the given partitions with the ``PARTITION`` column, which supports partition pruning."""
        partition_options = {
            "basePath": (self.root / table).path,
            "ignoreInvalidPartitionPaths": "true",
        }
        schema = self.schema(table).add(PARTITION, "string")
        return _read(
            self.spark,
            self.folders(table, partitions),
            schema,
            self.file_format(table) | partition_options,
        )

    def superseded(self) -> list[str]:
        """Return unreferenced directories, which a retention job may delete while no writer is active."""
        unreferenced = []
        for table, entry in self._manifest["tables"].items():
            if "generation" in entry:
                base_dir, referenced = self.root / _GENERATIONS_FOLDER / table, {
                    entry["generation"].rpartition("/")[2]
                }
            else:
                base_dir = self.root / table
                referenced = {
                    path.split("/")[1]
                    for paths in entry["folders"].values()
                    for path in paths
                }
            unreferenced += [
                f"{base_dir.path}/{name}"
                for name in base_dir.children()
                if name not in referenced
            ]
        return unreferenced

    @contextmanager
    def commit(self) -> Iterator[Commit]:
        """Atomically commit all writes in the block on exit. Nothing is committed if the block raises."""
        self._move_published_tables()
        manifest = copy.deepcopy(self._manifest)
        manifest["version"] += 1
        yield Commit(self, manifest)
        manifest_file = self._manifests / f"{manifest['version']:012}.json"
        manifest_file.create_text(
            json.dumps(manifest), draft=self._manifests / f"{uuid.uuid4().hex}.draft"
        )
        self._manifest = manifest
        self._move_published_tables()

    def _move_published_tables(self) -> None:
        """Move published tables to their fixed paths, resuming interrupted moves and preserving external files."""
        for table, entry in self._manifest["tables"].items():
            if self._awaits_move(entry):
                table_dir = self.root / table
                generation_dir = self.root / entry["generation"]
                for name in set(table_dir.children()) - set(entry["earlier_files"]):
                    (table_dir / name).move_to(generation_dir / name)
                if table_dir.exists():
                    table_dir.move_to(self.root / f"{entry['generation']}-predecessor")
                generation_dir.move_to(table_dir)

    def _awaits_move(self, entry: dict) -> bool:
        return "generation" in entry and (self.root / entry["generation"]).exists()

    def _entry(self, table: str) -> dict:
        if table not in self:
            raise FileNotFoundError(f"There is no table {table!r} in {self.root.path}")
        return self._manifest["tables"][table]


class Commit:
    """The pending writes of one job step. ``replace`` and ``append`` return the written rows, re-read from storage.

    Rows keyed by ``with_partition_key`` are written to one directory per partition.
    """

    def __init__(self, store: Store, manifest: dict) -> None:
        self.store = store
        self._manifest = manifest

    def create(
        self,
        table: str,
        schema: StructType,
        file_format: Mapping[str, str] = PARQUET_OPTIONS,
    ) -> None:
        """Create an empty ``table``, replacing any existing one."""
        entry = {
            "schema": schema.jsonValue(),
            "file_format": dict(file_format),
            "folders": {},
        }
        self._manifest["tables"][table] = entry

    def replace(
        self,
        table: str,
        rows: DataFrame,
        file_format: Mapping[str, str] = PARQUET_OPTIONS,
    ) -> DataFrame:
        """Replace the contents of ``table`` with ``rows``."""
        self.create(table, rows.drop(PARTITION).schema, file_format)
        return self.append(table, rows)

    def append(self, table: str, rows: DataFrame) -> DataFrame:
        """Append ``rows`` to ``table``, creating the table if it does not exist."""
        schema = rows.drop(PARTITION).schema
        if table not in self._manifest["tables"]:
            self.create(table, schema)
        entry = self._manifest["tables"][table]
        folder = f"{table}/{self._manifest['version']:012}-{uuid.uuid4().hex}"
        target = self.store.root / folder
        if PARTITION in rows.columns:
            rows.write.partitionBy(PARTITION).save(target.path, **entry["file_format"])
            partition_dirs = [
                name for name in target.children() if name.startswith(f"{PARTITION}=")
            ]
            written_paths = {
                name.removeprefix(f"{PARTITION}="): f"{folder}/{name}"
                for name in partition_dirs
            }
        else:
            rows.write.save(target.path, **entry["file_format"])
            written_paths = {UNPARTITIONED: folder}
        for partition, path in written_paths.items():
            entry["folders"].setdefault(partition, []).append(path)
        paths = [f"{self.store.root.path}/{path}" for path in written_paths.values()]
        return _read(self.store.spark, paths, schema, entry["file_format"])

    def publish(
        self,
        table: str,
        rows: DataFrame,
        file_format: Mapping[str, str] = PARQUET_OPTIONS,
    ) -> None:
        """Replace ``table`` with ``rows``, exposed as plain files at its fixed path after the commit."""
        previous_files = self._manifest["tables"].get(table, {}).get("files", [])
        generation = f"{_GENERATIONS_FOLDER}/{table}/{self._manifest['version']:012}-{uuid.uuid4().hex}"
        target = self.store.root / generation
        rows.write.save(target.path, **file_format)
        external_files = set((self.store.root / table).children()) - set(previous_files)
        if not external_files.isdisjoint(target.children()):
            raise FileExistsError(
                f"{self.store.root.path}/{table} holds the output of another job"
            )
        self.create(table, rows.schema, {**file_format, "pathGlobFilter": "part-*"})
        self._manifest["tables"][table].update(
            folders={UNPARTITIONED: [table]},
            generation=generation,
            files=target.children(),
            earlier_files=previous_files,
        )

    def folders(
        self, table: str, partitions: Collection[str] | None = None
    ) -> list[str]:
        """Return the table's paths like ``Store.folders``, including uncommitted changes."""
        return _get_partition_paths(
            self.store.root, self._manifest["tables"][table], partitions
        )

    def read(self, table: str) -> DataFrame:
        """Read ``table``, including uncommitted changes."""
        return self._read(table, self.folders(table))

    def take_out(self, table: str, paths: Collection[str]) -> DataFrame:
        """Remove the given ``folders``, or individual files in them, from the table and return their rows."""
        root = self.store.root
        removed_paths = {path.removeprefix(f"{root.path}/") for path in paths}
        parent_dirs = {path.rpartition("/")[0] for path in removed_paths}
        excluded = removed_paths | parent_dirs
        for partition_paths in self._manifest["tables"][table]["folders"].values():
            files = [
                f"{folder}/{name}"
                for folder in partition_paths
                if folder in parent_dirs
                for name in (root / folder).children()
            ]
            partition_paths[:] = [
                path
                for path in files + partition_paths
                if path not in excluded and not path.endswith("_SUCCESS")
            ]
        return self._read(table, sorted(paths))

    def clear(self, table: str, partitions: Collection[str]) -> None:
        """Drop the given partitions from ``table``."""
        for partition in partitions:
            self._manifest["tables"][table]["folders"].pop(partition, None)

    def mark_applied(self, source: str, batch_id: int = 0) -> None:
        """Mark this batch of ``source`` as applied in the same commit as its data, so replays can skip it."""
        self._manifest["applied"][source] = batch_id

    def forget_applied(self, prefix: str) -> None:
        """Reset the applied state of sources whose names start with ``prefix`` so they can be reprocessed."""
        applied = self._manifest["applied"]
        self._manifest["applied"] = {
            name: batch_id
            for name, batch_id in applied.items()
            if not name.startswith(prefix)
        }

    def _read(self, table: str, paths: list[str]) -> DataFrame:
        entry = self._manifest["tables"][table]
        return _read(
            self.store.spark,
            paths,
            StructType.fromJson(entry["schema"]),
            entry["file_format"],
        )


def with_partition_key(rows: DataFrame, key: Column) -> DataFrame:
    """Add ``key`` as the partition column. Its values must be non-null and valid in a directory name."""
    return rows.withColumn(PARTITION, key.cast("string"))


def _get_partition_paths(
    root: Location, entry: dict, partitions: Collection[str] | None
) -> list[str]:
    selected = (
        paths
        for partition, paths in entry["folders"].items()
        if partitions is None or partition in partitions
    )
    return [f"{root.path}/{path}" for paths in selected for path in paths]


def _read(
    spark: SparkSession,
    paths: list[str],
    schema: StructType,
    file_format: Mapping[str, str],
) -> DataFrame:
    if not paths:
        return (
            spark.range(0)
            .select(F.lit(None).cast(schema).alias("row"))
            .select("row.*")
            .limit(0)
        )
    return spark.read.load(paths, schema=schema, **file_format)
