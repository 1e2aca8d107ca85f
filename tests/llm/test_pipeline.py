"""End-to-end test of the five pipeline stages on a synthetic corpus with a test case injected for each."""

import corpus_pipeline
from deedbook.llm import bpe
from deedbook.llm.tables import BENCHMARK, DOCUMENTS
from tests.llm.corpus import generate_paragraph
from tests.support import write_parquet


def test_pipeline_applies_all_stages_and_preserves_clean_documents(spark, tmp_path):
    langs = ["en", "de", "fr"] * 12
    rows = [
        {"doc_id": i, "text": generate_paragraph(i, 150, lang), "lang": lang}
        for i, lang in enumerate(langs)
    ]
    expected = {row["doc_id"]: (row["lang"], row["text"]) for row in rows}
    benchmark_text = generate_paragraph("item", 30)
    injected_texts = {
        100: generate_paragraph("foreign", 150, "ru"),
        101: None,
        102: rows[0]["text"],
        103: rows[1]["text"] + " noch etwas",
        104: f"{generate_paragraph('before', 80)} {benchmark_text} {generate_paragraph('after', 80)}",
        # Fictitious email address.
        105: f"{generate_paragraph('letter', 150)} kim@example.org",
    }
    rows += [
        {"doc_id": doc_id, "text": text} for doc_id, text in injected_texts.items()
    ]
    write_parquet(DOCUMENTS.path(tmp_path), DOCUMENTS.schema, rows)
    write_parquet(
        BENCHMARK.path(tmp_path),
        BENCHMARK.schema,
        [{"item_id": 0, "text": benchmark_text}],
    )

    result = bpe.decode_documents(
        corpus_pipeline.run(spark, str(tmp_path)), bpe.Vocabulary.read()
    ).collect()

    expected[105] = "en", f"{generate_paragraph('letter', 150)} [EMAIL]"
    assert {row.doc_id: (row.lang, row.decoded) for row in result} == expected
    assert len(result) == len(expected) and all(
        row.n_tokens == len(row.token_ids) for row in result
    )
