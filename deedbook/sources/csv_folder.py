"""Read a folder of CSV files of any size into records."""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deedbook.operators.shaping import create_small_df
from deedbook.operators.sizing import repartition_if_small
from deedbook.sources.csv_chunks import split_lines
from deedbook.sources.csv_records import parse_records, split_deliveries
from deedbook.sources.filesystem import Location, require_input
from deedbook.sources.tables import BATCH_BYTES

# Maximum size of a file read whole by a single task. Larger files are read with one task per block.
WHOLE_FILE_BYTES = 32 << 20

_CSV_FILES = {
    "pathGlobFilter": "*.{[cC][sS][vV],[cC][sS][vV].gz}",
    "recursiveFileLookup": "true",
}
# The same filter for paths relative to the folder; Spark ignores names that start with a dot or an underscore.
_CSV_PATH = re.compile(r"(/[^._/][^/]*)+\.(?i:csv)(\.gz)?")


def parse_folder(
    spark: SparkSession, folder: str, any_order: bool = False
) -> DataFrame:
    """Parse all .csv and .csv.gz files under ``folder`` with ``parse_files``."""
    require_input(spark, folder)
    empty_files = find_zero_byte_files(spark, folder)
    if (
        empty_files.isEmpty()
        and spark.read.load(folder, "binaryFile", **_CSV_FILES).select("path").isEmpty()
    ):
        raise FileNotFoundError(f"There are no CSV files in {folder}")
    return parse_files(spark, [folder], empty_files, any_order)


def parse_files(
    spark: SparkSession, paths: list[str], empty: DataFrame, any_order: bool = False
) -> DataFrame:
    """Parse the files at or under ``paths`` with ``parse_records``, adding a rejection for each file in ``empty``.

    The uncompressed size of a compressed file is unknown, so it is read line by line like a large file.
    """
    records = split_deliveries(empty.withColumn("csv_text", F.lit("")), any_order)
    if paths:
        paths = [re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path) for path in paths]
        is_large = (F.col("_metadata.file_size") > WHOLE_FILE_BYTES) | F.col(
            "_metadata.file_name"
        ).endswith(".gz")
        small_files = spark.read.text(paths, wholetext=True, **_CSV_FILES).filter(
            ~is_large
        )
        records = repartition_if_small(
            records.union(
                split_deliveries(
                    _select_file_metadata(small_files, "value AS csv_text"), any_order
                )
            )
        )
        large_files = _select_file_metadata(
            spark.read.load(paths, "binaryFile", **_CSV_FILES).filter(is_large)
        )
        if not large_files.isEmpty():
            lines = spark.read.text(paths, lineSep="\n", **_CSV_FILES).filter(is_large)
            lines = _select_file_metadata(
                lines, "value AS csv_text", "_metadata.file_block_start AS block"
            )
            records = records.unionByName(split_lines(large_files, lines, any_order))
    return parse_records(records)


def find_zero_byte_files(spark: SparkSession, folder: str) -> DataFrame:
    """List the zero-byte CSV files (failed uploads) under ``folder``, which Spark's readers silently skip.

    Their file IDs differ from the IDs the same paths get once they have content.
    """
    root = Location(spark, folder)
    prefix = root.qualified()
    files = [
        (path, modified_ms)
        for path, modified_ms in root.empty_files()
        if _CSV_PATH.fullmatch(path.removeprefix(prefix) or path[path.rindex("/") :])
    ]
    return create_small_df(spark, files, "path STRING, modified BIGINT").selectExpr(
        "xxhash64(path, 0) AS file_id",
        "substring_index(path, '/', -1) AS file_name",
        "timestamp_millis(modified) AS delivered_at",
    )


def watch_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the ``path`` and metadata, but not the content, of existing and new CSV files in ``folder``."""
    require_input(spark, folder)
    schema = "path STRING, modificationTime TIMESTAMP, length BIGINT, content BINARY"
    files = spark.readStream.load(
        folder, "binaryFile", schema, maxBytesPerTrigger=BATCH_BYTES, **_CSV_FILES
    )
    return _select_file_metadata(files, "path")


def _select_file_metadata(files: DataFrame, *also: str) -> DataFrame:
    return files.selectExpr(
        "xxhash64(_metadata.file_path) AS file_id",
        "_metadata.file_name AS file_name",
        "_metadata.file_modification_time AS delivered_at",
        *also,
    )
