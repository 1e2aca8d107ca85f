"""Running numpy code in Spark's tasks, and adding up what the tasks have counted."""

import io
import threading
import uuid
import zipfile
from collections.abc import Callable, Iterator
from importlib.resources import files

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from deedbook.sources.filesystem import Location
from deedbook.sources.scratch import shared_folder

Batches = Iterator[pa.RecordBatch]

# Spark's default suits narrow rows. Of whole texts, a task holds a batch several times over.
BATCH_BYTES = 2 << 20

_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_PACKAGE = "deedbook"
# A summed array is cut into this many slices, so that as many tasks can share the adding.
_SLICES = 1024

_package_upload_lock = threading.Lock()
_prepared_app_ids: set[str] = set()


def prepare_session(spark: SparkSession) -> None:
    """Bound the batches that tasks get, unless the user has, and make this package importable on the executors."""
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, BATCH_BYTES)
    context = spark.sparkContext
    with _package_upload_lock:
        if context.applicationId in _prepared_app_ids:
            return
        content = io.BytesIO()
        with zipfile.ZipFile(content, "w") as archive:
            for name, source in _iter_source_files(files(_PACKAGE), _PACKAGE):
                archive.writestr(name, source)
        target = (
            Location(spark, shared_folder(spark)) / f"{_PACKAGE}-{uuid.uuid4().hex}.zip"
        )
        target.create_bytes(content.getvalue())
        context.addPyFile(target.qualified())
        _prepared_app_ids.add(context.applicationId)


def make_arrow_udf(
    spark: SparkSession, function: Callable[..., pa.Array], result: pa.DataType
) -> Callable[..., Column]:
    """A function of Arrow arrays as a function of columns."""
    prepare_session(spark)
    task_has_begun = False

    def apply(*arrays: pa.Array) -> pa.Array:
        nonlocal task_has_begun
        if not task_has_begun:
            _release_unused_memory()
            task_has_begun = True
        return function(*arrays)

    apply.__name__ = function.__name__
    return F.arrow_udf(apply, from_arrow_type(result))


def sum_over_partitions(
    rows: DataFrame, measure: Callable[[Batches], np.ndarray], shape: tuple[int, ...]
) -> np.ndarray:
    """The sum of the arrays of a fixed ``shape`` that ``measure`` makes of each partition.

    The executors add them up slice by slice, so only one array comes back however many partitions there are.
    """
    prepare_session(rows.sparkSession)
    cuts = np.unique(np.linspace(0, np.prod(shape), _SLICES + 1).astype(np.int64))
    schema = "slice long, kind string, content binary"

    def as_batch(slices: dict[int, np.ndarray]) -> Batches:
        narrowed = ((at, _downcast_counts(part)) for at, part in slices.items())
        filled = [
            {"slice": at, "kind": part.dtype.str, "content": part.tobytes()}
            for at, part in narrowed
        ]
        if filled:
            yield pa.RecordBatch.from_pylist(filled)

    def sliced(batches: Batches) -> Batches:
        _release_unused_memory()
        parts = np.split(measure(batches).ravel(), cuts[1:-1])
        return as_batch({at: part for at, part in enumerate(parts) if part.any()})

    def added(batches: Batches) -> Batches:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for at, kind, content in zip(
                batch["slice"].to_pylist(), batch["kind"].to_pylist(), batch["content"]
            ):
                part = np.frombuffer(content.as_buffer(), kind)
                sums[at] = sums.get(at, 0) + part.astype(f"{part.dtype.kind}8")
        return as_batch(sums)

    summed = (
        rows.mapInArrow(sliced, schema)
        .repartition("slice")
        .mapInArrow(added, schema)
        .collect()
    )
    total = np.zeros(shape, np.result_type(np.uint32, *{row.kind for row in summed}))
    for at, kind, content in summed:
        total.ravel()[cuts[at] : cuts[at + 1]] = np.frombuffer(content, kind)
    return total


def _release_unused_memory() -> None:
    """Workers outlive their tasks, and their allocators would keep the most that any earlier task needed."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def _downcast_counts(values: np.ndarray) -> np.ndarray:
    """Counts travel in as few bytes as they need."""
    return (
        values.astype(np.min_scalar_type(values.max()))
        if values.dtype.kind == "u"
        else values
    )


def _iter_source_files(folder, prefix: str) -> Iterator[tuple[str, bytes]]:
    for entry in folder.iterdir():
        if entry.is_dir():
            yield from _iter_source_files(entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{prefix}/{entry.name}", entry.read_bytes()
