"""Incremental merges, upserts and compaction for stored tables."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deedbook.operators.membership import bloom_filter_by_keys
from deedbook.sources.filesystem import Location
from deedbook.sources.store import UNPARTITIONED, Commit, Store, with_partition_key

MAX_FOLDERS = 32


def merge_deltas(
    commit: Commit,
    table: str,
    deltas: DataFrame,
    keys: Sequence[str],
    keep: str = "true",
) -> None:
    """Merge ``deltas`` into a summary table by ``keys``, summing other columns and retaining rows matching ``keep``."""
    if table in commit.store:
        deltas = deltas.unionByName(commit.store.read(table))
    sums = (F.sum(name).alias(name) for name in deltas.columns if name not in keys)
    commit.replace(table, deltas.groupBy(*keys).agg(*sums).filter(keep))


def detach_matching_files(
    commit: Commit, table: str, key: str, keys_df: DataFrame
) -> DataFrame:
    """Detach the files containing any key in ``keys_df`` from ``table`` and return all their rows for rewriting."""
    if not commit.folders(table):
        return commit.read(table)
    path_depth = 3 if UNPARTITIONED in commit.store.partitions(table) else 4
    key_locations = commit.read(table).select(
        key, F.substring_index("_metadata.file_path", "/", -path_depth).alias("file")
    )
    files = (
        bloom_filter_by_keys(key_locations, keys_df, key)
        .distinct()
        .join(keys_df, key, "left_semi")
        .select("file")
        .distinct()
    )
    return commit.take_out(
        table, [f"{commit.store.root.path}/{row.file}" for row in files.collect()]
    )


def compact(
    commit: Commit,
    table: str,
    combine: Callable[[DataFrame], DataFrame] = lambda df: df,
    most_folders: int = MAX_FOLDERS,
) -> None:
    """Compact the newest folders into one in each partition that has at least ``most_folders`` folders.

    Compaction is size-tiered: an older folder is included only once the newer ones together reach its
    size, so each row is rewritten a logarithmic number of times.
    """
    for partition in commit.store.partitions(table) if table in commit.store else ():
        folders = commit.folders(table, [partition])
        if len(folders) >= most_folders:
            sizes = [Location(commit.store.spark, folder).size() for folder in folders]
            start = next(
                (i for i, size in enumerate(sizes[:-2]) if size <= sum(sizes[i + 1 :])),
                len(sizes) - 2,
            )
            df = combine(commit.take_out(table, folders[start:]))
            commit.append(
                table,
                (
                    df
                    if partition == UNPARTITIONED
                    else with_partition_key(df, F.lit(partition))
                ),
            )


@dataclass(frozen=True)
class KeyedTable:
    """A large merge-on-read table with one row per ``key``, where ``combine`` reduces a key's rows to one.

    An upsert appends only its own batch, and reads merge the batches. At ``most_batches``, the newest are
    compacted. Shuffle and write costs therefore scale with the batch size rather than the table size.
    """

    name: str
    key: str
    combine: Callable[[DataFrame], DataFrame]
    most_batches: int = MAX_FOLDERS

    def read(self, store: Store) -> DataFrame:
        """Read the full table, merged to one row per key."""
        df = store.read(self.name)
        return self.combine(df) if len(store.folders(self.name)) > 1 else df

    def look_up(self, store: Store, keys_df: DataFrame) -> DataFrame:
        """Return the rows whose key appears in ``keys_df``."""
        return self.combine(
            bloom_filter_by_keys(store.read(self.name), keys_df, self.key)
        ).join(keys_df, self.key, "left_semi")

    def upsert(self, commit: Commit, df: DataFrame) -> DataFrame:
        """Upsert ``df``, which must have one row per key, and return the written rows."""
        compact(commit, self.name, self.combine, self.most_batches)
        return commit.append(self.name, df)
