"""Definitions of the corpus tables in a data directory."""

from pyspark.sql.types import LongType, StringType, StructField, StructType

from deedbook.sources.tables import Table


def _table(name: str, **columns) -> Table:
    return Table(
        name,
        StructType(
            [StructField(column, data_type()) for column, data_type in columns.items()]
        ),
    )


DOCUMENTS = _table(
    "documents",
    doc_id=LongType,
    text=StringType,
    lang=StringType,
    source=StringType,
    n_chars=LongType,
)
PAGES = _table("pages", page_id=LongType, url=StringType, html=StringType)
BENCHMARK = _table("benchmark", item_id=LongType, text=StringType)
