"""The five Parquet tables in a data directory, each read with an explicit schema."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from deedbook import schema
from deedbook.sources.filesystem import require_input

# Approximate micro-batch size limit when a stream processes a backlog.
BATCH_BYTES = 64 << 30


@dataclass(frozen=True)
class Table:
    """A table stored in a data directory as ``<name>.parquet``, either a single file or a directory."""

    name: str
    schema: StructType

    def path(self, data_dir: str) -> str:
        return f"{data_dir}/{self.name}.parquet"

    def require(self, spark: SparkSession, data_dir: str) -> str:
        """Return the table's path, raising ``FileNotFoundError`` if it does not exist."""
        require_input(spark, self.path(data_dir))
        return self.path(data_dir)

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the table from ``data_dir``."""
        return self.read_at(spark, self.path(data_dir))

    def stream(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the table from ``data_dir`` as a stream."""
        return self.stream_at(spark, self.path(data_dir))

    def read_at(self, spark: SparkSession, path: str) -> DataFrame:
        """Read any Parquet file or directory with this table's schema."""
        require_input(spark, path)
        return spark.read.schema(self.schema).parquet(path)

    def stream_at(self, spark: SparkSession, path: str) -> DataFrame:
        """Stream existing and newly added Parquet files from ``path`` with this table's schema."""
        require_input(spark, path)
        # The file stream source rejects a single-file path but accepts a glob that matches it.
        parent_dir, separator, name = path.rstrip("/").rpartition("/")
        glob_pattern = f"{parent_dir}{separator}{{{name}}}"
        return (
            spark.readStream.schema(self.schema)
            .option("maxBytesPerTrigger", BATCH_BYTES)
            .parquet(glob_pattern)
        )


RAW = Table("property_raw", schema.RAW_SCHEMA)
LEDGER = Table("property_ledger", schema.LEDGER_SCHEMA)
FEED = Table("property_feed", schema.FEED_SCHEMA)
DELIVERIES = Table("export_files", schema.DELIVERY_SCHEMA)
VIEWS = Table("slicer_views", schema.VIEW_SCHEMA)
