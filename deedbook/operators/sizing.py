"""Size-based broadcast and repartitioning decisions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deedbook.sources.scratch import materialize

# Broadcast threshold, measured in bytes on disk.
BROADCAST_BYTES = 10 << 20

# Minimum file split size, given Spark's default ``spark.sql.files.openCostInBytes``.
SMALLEST_SPLIT_BYTES = 4 << 20
_SPREAD_BYTES_PER_TASK = 256 << 10


def input_bytes(rows: DataFrame) -> int:
    """Return the total size of the source tables of ``rows``. Tables of unknown size count as very large."""
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(str(leaves.apply(i).computeStats().sizeInBytes()))
        for i in range(leaves.size())
    )


def fits_broadcast(lookup: DataFrame) -> bool:
    """Return whether the materialized tables that ``lookup`` reads are small enough to broadcast."""
    return input_bytes(lookup) <= BROADCAST_BYTES


def broadcast_if_small(lookup: DataFrame) -> DataFrame:
    """Add a broadcast hint to a lookup backed by a materialized table, if it is within the threshold.

    Larger lookups use a shuffle join, where adaptive query execution (AQE) splits skewed partitions.
    """
    return F.broadcast(lookup) if fits_broadcast(lookup) else lookup


def materialize_lookup(rows: DataFrame, label: str) -> DataFrame:
    """Materialize an aggregate that will be joined back to its source rows, and broadcast it if it fits.

    Without materialization, the join would reuse the aggregate's partitioning, which prevents AQE from
    splitting skewed partitions.
    """
    return broadcast_if_small(materialize(rows, label))


def repartition_if_small(rows: DataFrame) -> DataFrame:
    """Repartition an input too small to give each core a split, to parallelize expensive parsing.

    Larger inputs already use every core and are not shuffled.
    """
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    size_bytes = input_bytes(rows)
    num_tasks = min(num_cores, size_bytes // _SPREAD_BYTES_PER_TASK)
    return (
        rows.repartition(num_tasks)
        if num_tasks > 1 and size_bytes < num_cores * SMALLEST_SPLIT_BYTES
        else rows
    )
