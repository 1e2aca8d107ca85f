"""Tests that operators and pipeline stages handle edge-case rows, empty input, and column name conflicts."""

from functools import partial

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from deedbook.llm import (
    bpe,
    decontamination,
    extraction,
    jaccard,
    language,
    licenses,
    pii,
    quality,
    secrets,
    sharding,
)
from deedbook.llm.tables import BENCHMARK, DOCUMENTS
from tests.llm.corpus import documents, make_edge_case_rows, generate_paragraph
from tests.support import write_parquet

INTERNAL_NAMES = (
    "text_id key size row rows range weight origin words lines value count component token stays first_id language lot"
    " codes c candidate profile host wrapper start"
).split()
OUTPUT_NAMES = (
    "token_ids lang_pred score rejected pii_spans secret_spans license_spans license_category curve_index shard slot"
    " n_words failure_bits kept contaminated n_shingles component_id"
).split()
ROW_COUNT = len(make_edge_case_rows())


def main_text(docs, folder):
    pages_df = docs.withColumns(
        {"url": F.concat(F.lit("https://"), "source"), "html": F.col("text")}
    )
    return extraction.extract_main_text(pages_df, extraction.induce_wrappers(pages_df))


def with_benchmark(operator, docs, folder):
    return operator(docs, BENCHMARK.read(docs.sparkSession, folder))


# name -> (operator, expected row count for the edge-case input, whether it preserves extra columns)
OPERATORS = {
    "contamination_report": (
        partial(with_benchmark, decontamination.contamination_report),
        ROW_COUNT,
        False,
    ),
    "drop_contaminated": (
        partial(with_benchmark, decontamination.drop_contaminated),
        ROW_COUNT - 1,
        True,
    ),
    "main_text": (main_text, ROW_COUNT, True),
    "personal_data": (
        lambda docs, _: pii.redact_personal_data(
            docs, pii.default_model(docs.sparkSession)
        ),
        ROW_COUNT,
        True,
    ),
    "near_duplicates": (
        lambda docs, _: jaccard.drop_near_duplicates(docs),
        ROW_COUNT - 1,
        True,
    ),
    "licenses": (lambda docs, _: licenses.scan_licenses(docs), ROW_COUNT, True),
    "language": (
        lambda docs, _: language.identify_language(
            docs, language.fit_language_model(docs)
        ),
        ROW_COUNT,
        True,
    ),
    "secrets": (
        lambda docs, _: secrets.redact_secrets(docs, secrets.default_model()),
        ROW_COUNT,
        True,
    ),
    "tokens": (
        lambda docs, _: bpe.encode_documents(docs, bpe.Vocabulary.read()),
        ROW_COUNT,
        True,
    ),
    "quality": (
        lambda docs, _: quality.apply_policy(quality.build_ledger(docs)),
        ROW_COUNT,
        False,
    ),
    "shards": (
        lambda docs, _: sharding.assign_shards(docs, ["lang", "n_chars"], 3),
        ROW_COUNT,
        True,
    ),
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    folder = tmp_path_factory.mktemp("benchmark")
    items = [
        {"item_id": 1, "text": generate_paragraph(2, 60)},
        {"item_id": 2, "text": ""},
        {},
    ]
    write_parquet(BENCHMARK.path(folder), BENCHMARK.schema, items * 2)
    return str(folder)


def make_documents_with_conflicting_columns(spark, rows):
    return documents(spark, rows).withColumns(
        dict.fromkeys(INTERNAL_NAMES + OUTPUT_NAMES, F.lit("mine"))
    )


@pytest.mark.parametrize(
    ("operator", "rows", "keeps_columns"), OPERATORS.values(), ids=OPERATORS
)
def test_operator_handles_edge_case_rows_and_conflicting_columns(
    spark, folder, operator, rows, keeps_columns
):
    result = operator(
        make_documents_with_conflicting_columns(spark, make_edge_case_rows()), folder
    ).toArrow()

    assert result.num_rows == rows
    assert len(set(result.column_names)) == result.num_columns
    if keeps_columns:
        assert {
            value for name in INTERNAL_NAMES for value in result[name].to_pylist()
        } == {"mine"}


@pytest.mark.parametrize(
    "name",
    [
        name
        for name in OPERATORS
        if name not in ("near_duplicates", "drop_contaminated")
    ],
)
def test_operator_handles_empty_input(spark, folder, name):
    assert (
        OPERATORS[name][0](
            make_documents_with_conflicting_columns(spark, []), folder
        ).collect()
        == []
    )


@pytest.mark.parametrize(
    ("name", "stage"), corpus_pipeline.STAGES, ids=dict(corpus_pipeline.STAGES)
)
def test_stage_handles_empty_input(spark, folder, name, stage):
    assert (
        stage(
            spark, make_documents_with_conflicting_columns(spark, []), folder
        ).collect()
        == []
    )


@pytest.mark.parametrize(
    ("name", "dropped"),
    [
        ("language_id", [0, 1, 2, 3, 6, None]),
        ("near_duplicates", [50]),
        ("decontamination", [50]),
        ("personal_data", []),
        ("tokens", []),
    ],
)
def test_stage_handles_edge_case_rows_and_conflicting_columns(
    spark, folder, name, dropped
):
    result = dict(corpus_pipeline.STAGES)[name](
        spark,
        make_documents_with_conflicting_columns(spark, make_edge_case_rows()),
        folder,
    )

    ids = result.toArrow()["doc_id"].to_pylist()
    assert sorted(ids + dropped, key=str) == sorted(
        (row.get("doc_id") for row in make_edge_case_rows()), key=str
    )
    assert name == "tokens" or result.dtypes == [
        (f.name, f.dataType.simpleString()) for f in DOCUMENTS.schema
    ]


def test_invalid_utf8_bytes_become_replacement_characters(spark):
    invalid_df = spark.range(1).select(
        F.col("id").alias("doc_id"),
        F.unhex(F.lit("61FF62")).cast("string").alias("text"),
    )
    vocabulary = bpe.Vocabulary.read()

    decoded_df = bpe.decode_documents(
        bpe.encode_documents(invalid_df, vocabulary), vocabulary
    ).select("decoded")

    assert decoded_df.first().decoded == "a�b"
