"""Intermediate tables stored in the cluster's shared folder so that they survive executor loss."""

import tempfile
import threading
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from deedbook.sources.filesystem import Location

SHARED_FOLDER_CONFIG_KEY = "spark.checkpoint.dir"

# Parquet options for intermediate tables that hold a job's entire input, where size matters more than speed.
COMPRESSION_OPTIONS = {"compression": "zstd"}

_folder_lock = threading.Lock()
_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)


def shared_folder(spark: SparkSession) -> str:
    """The folder that ``spark.checkpoint.dir`` names; only a local session may go without the setting."""
    sc = spark.sparkContext
    with _folder_lock:
        folder = spark.conf.get(SHARED_FOLDER_CONFIG_KEY, None) or sc.getCheckpointDir()
        if folder:
            return folder
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {SHARED_FOLDER_CONFIG_KEY} to a folder that all executors can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="deedbook-"))
        return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under this application's scratch folder."""
    return f"{_scratch_folder(spark)}/{purpose}-{uuid.uuid4().hex}"


def materialize(
    rows: DataFrame, purpose: str, options: Mapping[str, str] | None = None
) -> DataFrame:
    """Write ``rows`` to a scratch Parquet table with the given ``options`` and read it back.

    Unlike caching, this survives executor loss, truncates the lineage and provides accurate size
    statistics for planning downstream joins.
    """
    spark = rows.sparkSession
    path = scratch_path(spark, purpose)
    rows.write.options(**(options or {})).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Store intermediate tables created in this context in a temporary folder that is deleted on exit.

    Lazy results may still depend on those tables, so they must be consumed inside the context.
    """
    with Location(spark, _scratch_folder(spark)).temporary_folder() as folder:
        token = _scope_folder.set(folder.path)
        try:
            yield
        finally:
            _scope_folder.reset(token)


def _scratch_folder(spark: SparkSession) -> str:
    return (
        _scope_folder.get()
        or f"{shared_folder(spark).rstrip('/')}/deedbook-{spark.sparkContext.applicationId}"
    )
