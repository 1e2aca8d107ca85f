"""Tests for language identification: held-out accuracy, multiple centroids per language, and rejection."""

import zlib

import pytest
from pyspark.sql import functions as F

from deedbook.llm import language, queries
from deedbook.llm.language import training
from deedbook.llm.tables import DOCUMENTS
from tests.llm.corpus import (
    LONG_TEXT,
    collect_column_by_id,
    documents,
    generate_paragraph,
)
from tests.support import read_parquet, collect_rows, write_parquet


def make_labelled_documents(spark, **langs_by_label):
    """Build 60 synthetic documents per label from the syllables of that label's languages."""
    rows = [
        {
            "text": generate_paragraph(
                f"{label}{i}", 10 + 4 * i, langs[i % len(langs)]
            ),
            "lang": label,
        }
        for label, langs in langs_by_label.items()
        for i in range(60)
    ]
    return documents(spark, rows)


@pytest.fixture(scope="module")
def model(spark):
    return language.fit_language_model(
        make_labelled_documents(spark, en=["en"], de=["de"], fr=["fr"])
    )


def test_held_out_documents_are_identified_and_excluded_from_training(
    spark, data_dir, tmp_path
):
    rows = sorted(read_parquet(DOCUMENTS.path(data_dir)), key=lambda row: row["doc_id"])
    held_out = [zlib.crc32(str(row["doc_id"]).encode()) % 5 == 0 for row in rows]
    mislabelled = [
        row | {"lang": "xx", "source": None} if is_held_out else row
        for row, is_held_out in zip(rows, held_out)
    ]
    write_parquet(DOCUMENTS.path(tmp_path), DOCUMENTS.schema, mislabelled)

    result, mislabelled_result = (
        sorted(queries.language_id(spark, str(folder)).collect())
        for folder in (data_dir, tmp_path)
    )

    is_correct = [
        prediction.lang_pred == row["lang"]
        for prediction, row in zip(result, rows)
        if prediction.held_out
    ]
    assert [prediction.held_out for prediction in result] == held_out
    assert sum(is_correct) >= 0.98 * len(is_correct) and all(
        0 <= prediction.score <= 1 for prediction in result
    )
    assert result == mislabelled_result


def test_accepts_known_languages_at_any_length_and_rejects_unknown_languages(
    spark, model
):
    known_texts = [
        generate_paragraph("a", 3, "de"),
        generate_paragraph("b", 40, "fr").upper(),
        LONG_TEXT,
    ]
    unknown_texts = [generate_paragraph("c", 100, "ru"), "qzx wvk jjq xkcd " * 30]

    result = language.identify_language(
        documents(spark, known_texts + unknown_texts), model
    )

    assert collect_column_by_id(result, "lang_pred")[:3] == ["de", "fr", "en"]
    assert set(collect_column_by_id(result, "lang_pred")) <= {"de", "fr", "en"}
    assert collect_column_by_id(result, "rejected") == [False] * 3 + [True] * 2


def test_prediction_uses_full_text_not_just_prefix(spark, model):
    text = f"{generate_paragraph(0, 2000, 'en')} {generate_paragraph(0, 20_000, 'de')}"

    assert collect_column_by_id(
        language.identify_language(documents(spark, [text]), model), "lang_pred"
    ) == ["de"]


def test_text_without_letters_is_undetermined(spark, model):
    result = language.identify_language(
        documents(spark, [None, "", " 12 ?! 😀 ́"]), model
    )

    assert set(collect_rows(result.select("lang_pred", "score", "rejected"))) == {
        ("und", 0.0, True)
    }


def test_multiple_centroids_improve_scores_for_language_with_two_scripts(spark):
    train_df = make_labelled_documents(spark, both=["fr", "ru"], de=["de"])
    test_df = documents(
        spark, [generate_paragraph("new", 200, lang) for lang in ("fr", "ru")]
    )

    single_centroid_df, multi_centroid_df = (
        language.identify_language(test_df, language.fit_language_model(train_df, n))
        for n in (1, 4)
    )

    assert collect_column_by_id(multi_centroid_df, "lang_pred") == ["both", "both"]
    assert (
        min(collect_column_by_id(multi_centroid_df, "score"))
        > max(collect_column_by_id(single_centroid_df, "score")) + 0.1
    )


def test_ties_break_alphabetically_and_model_without_labels_predicts_undetermined(
    spark,
):
    docs = documents(
        spark,
        [
            {"doc_id": i, "text": "same words", "lang": lang}
            for i, lang in enumerate("ba")
        ],
    )
    unlabelled = docs.withColumn("lang", F.lit(None))

    assert collect_column_by_id(
        language.identify_language(docs, language.fit_language_model(docs)), "lang_pred"
    ) == ["a", "a"]
    assert (
        collect_column_by_id(
            language.identify_language(docs, language.fit_language_model(unlabelled)),
            "lang_pred",
        )
        == ["und"] * 2
    )


def test_raises_when_too_many_languages_to_broadcast(spark, monkeypatch):
    monkeypatch.setattr(training, "MOST_CENTROIDS", 4)

    with pytest.raises(ValueError, match="at most 1 languages"):
        language.fit_language_model(
            make_labelled_documents(spark, en=["en"], de=["de"])
        )
