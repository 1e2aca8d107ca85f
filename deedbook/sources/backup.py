"""Backup and restore of the cleaned table as portable, round-trippable CSV files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deedbook.sources.store import Store

TABLE = "cleaned_sales"

# Multiline CSV files are not splittable (one task reads each), so cap the rows per file.
ROWS_PER_FILE = 100_000

# Use standard CSV quoting (doubled quotes); by default Spark escapes with backslashes and trims on write.
_CSV_OPTIONS = {
    "format": "csv",
    "header": "true",
    "escape": '"',
    "emptyValue": "",
    "multiLine": "true",
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "maxRecordsPerFile": str(ROWS_PER_FILE),
}


def write_backup(sales: DataFrame, folder: str) -> None:
    """Write ``sales`` to ``<folder>/cleaned_sales``, keeping the previous backup until the write completes."""
    with Store(sales.sparkSession, folder).commit() as commit:
        commit.publish(
            TABLE,
            sales.withColumn(
                "purchase_quarter", F.col("purchase_quarter").cast("string")
            ),
            _CSV_OPTIONS,
        )


def read_backup(spark: SparkSession, folder: str) -> DataFrame:
    """Read the backup. Dates are returned as strings, and empty strings (written as empty fields) as null."""
    return Store(spark, folder).read(TABLE)
