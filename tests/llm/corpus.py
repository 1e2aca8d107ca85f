"""Small test corpora of synthetic text generated from syllables."""

import random
from unittest import mock

from deedbook.llm.tables import DOCUMENTS
from deedbook.operators import sizing
from tests.event_log import collect_task_metrics
from tests.support import create_dataframe, spark_settings

SYLLABLES = {
    "en": "th er on an re he in ed nd ha at en es st ing ly".split(),
    "de": "en er ch ein ung sch ä ö ü ß keit ver ge be ich tz".split(),
    "fr": "é è ou ai en eau eux ment que le ç ê oi tre ier aux".split(),
    "ru": "ст но то на ен ов ни ра во ко ый ть ия же ло пр".split(),
}


def prose(rng, num_words, lang="en"):
    """Generate a list of ``num_words`` synthetic words."""
    return [
        "".join(rng.choices(SYLLABLES[lang], k=rng.choice([1, 2, 3, 3, 4])))
        for _ in range(num_words)
    ]


def generate_paragraph(seed, num_words, lang="en"):
    return " ".join(prose(random.Random(seed), num_words, lang))


LONG_TEXT = generate_paragraph("long", 60_000)
# Edge cases: null, empty, whitespace, control characters, a very long word, non-Latin scripts, digits, a long text.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "\0\x1c\x85\xa0",
    "x" * 50_000,
    "İß 😀 漢字かな é",
    "12345",
    LONG_TEXT,
]


def documents(spark, rows):
    """Create a documents DataFrame from row dicts or from texts, which get their index as ``doc_id``."""
    rows = [
        row if isinstance(row, dict) else {"doc_id": i, "text": row}
        for i, row in enumerate(rows)
    ]
    return create_dataframe(spark, DOCUMENTS.schema, rows)


def make_edge_case_rows():
    """Return rows for the edge-case texts, plus an all-null row, a duplicate row, a duplicate ID and a null ID."""
    rows = [
        {"doc_id": i, "text": text, "lang": "en", "source": "a"}
        for i, text in enumerate(EDGE_CASE_TEXTS)
    ]
    duplicate = {"doc_id": 50, "text": generate_paragraph(1, 60), "lang": "en"}
    return [
        *rows,
        {},
        duplicate,
        duplicate,
        duplicate | {"text": generate_paragraph(2, 60)},
        {"text": generate_paragraph(3, 60)},
    ]


def collect_column_by_id(df, column):
    return [
        row[column] for row in df.select("doc_id", column).orderBy("doc_id").collect()
    ]


def measure_max_task_shuffle_rows(spark, action):
    """Return the maximum shuffle rows read by any task of ``action``, with broadcasts disabled to simulate scale."""
    settings = {
        "spark.sql.shuffle.partitions": 32,
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.coalescePartitions.enabled": False,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": 1000,
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": 1000,
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.2",
    }
    with spark_settings(spark, settings), mock.patch.object(
        sizing, "BROADCAST_BYTES", -1
    ):
        return max(
            task["Shuffle Read Metrics"]["Total Records Read"]
            for task in collect_task_metrics(spark, action)
        )
