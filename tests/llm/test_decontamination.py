"""Test detection of injected copies and paraphrases, the SVD against a dense SVD, and search against brute force."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from deedbook.llm import decontamination, queries
from deedbook.llm.decontamination import leaks
from deedbook.llm.decontamination.latent_space import (
    TermMatrix,
    compute_right_singular_vectors,
)
from deedbook.llm.decontamination.passages import (
    split_passages,
    count_passage_frequencies,
    word_codes,
)
from deedbook.llm.decontamination.search import Item, Search
from deedbook.llm.tables import BENCHMARK, DOCUMENTS
from deedbook.operators.shaping import create_small_df
from tests.llm.corpus import (
    LONG_TEXT,
    collect_column_by_id,
    documents,
    generate_paragraph,
    prose,
)
from tests.support import read_parquet, collect_rows


def benchmark(spark, texts):
    return create_small_df(spark, enumerate(texts), "item_id long, text string")


def common_subsequence(left, right):
    row = [0] * (len(right) + 1)
    for left_word in left:
        prev_row, row = row, [0]
        for i, right_word in enumerate(right):
            row.append(
                prev_row[i] + 1
                if left_word == right_word
                else max(row[-1], prev_row[i + 1])
            )
    return row[-1]


def generate_paraphrase(rng, words, edit_rate):
    """Generate a synthetic paraphrase by replacing a fraction ``edit_rate`` of the words with 0-2 words each."""
    edit_indices = set(rng.sample(range(len(words)), round(edit_rate * len(words))))
    return [
        new_word
        for i, word in enumerate(words)
        for new_word in (prose(rng, i % 3, "fr") if i in edit_indices else [word])
    ]


def test_flags_sample_documents_that_quote_benchmark(spark, data_dir):
    def normalize_text(row):
        return " ".join(re.findall(r"\w+", row["text"].lower()))

    items = {
        row["item_id"]: normalize_text(row)
        for row in read_parquet(BENCHMARK.path(data_dir))
    }
    texts = map(
        normalize_text,
        sorted(read_parquet(DOCUMENTS.path(data_dir)), key=lambda row: row["doc_id"]),
    )
    expected = [
        ",".join(str(item_id) for item_id in sorted(items) if items[item_id] in text)
        for text in texts
    ]

    assert collect_column_by_id(
        queries.benchmark_leaks(spark, data_dir), "leaked_items"
    ) == expected and any(expected)


@pytest.mark.parametrize(
    ("count", "block_words"), [(60, 1000), (1200, leaks.BLOCK_WORDS)]
)
def test_detects_paraphrases_without_false_positives(
    spark, monkeypatch, count, block_words
):
    monkeypatch.setattr(leaks, "BLOCK_WORDS", block_words)
    rng = random.Random(count)
    items = [prose(rng, rng.randint(12, 70)) for _ in range(count)]
    paraphrases = [
        generate_paraphrase(rng, item, edit_rate)
        for item, edit_rate in zip(items, [0, 0.1, 0.2, 0.3] * 15)
    ]
    texts = [
        prose(rng, rng.randrange(90)) + words + prose(rng, rng.randrange(90))
        for words in paraphrases
    ]
    assert all(
        common_subsequence(item, text) >= 0.6 * len(item)
        for item, text in zip(items, texts)
    )
    texts += [prose(rng, 200) for _ in range(200)]

    leaks_df = decontamination.find_leaks(
        documents(spark, map(" ".join, texts)), benchmark(spark, map(" ".join, items))
    )

    pairs = set(collect_rows(leaks_df.select("doc_id", "item_id")))
    expected = {(i, i) for i in range(len(paraphrases))}
    assert {(i, i) for i in range(0, len(paraphrases), 4)} <= pairs <= expected
    assert len(pairs) >= 0.95 * len(expected)


@pytest.mark.parametrize(("changed", "rank"), [(0, 256), (0, 1), (1, 256)])
def test_detects_short_items_regardless_of_document_frequency(spark, changed, rank):
    rng = random.Random(0)
    # Build items from words that are frequent in the corpus, so they have low IDF relative to the surrounding text.
    frequent_words = sorted(set(prose(rng, 40, "de")))
    items = [rng.sample(frequent_words, size + changed) for size in (6, 8, 10)]
    quotes = [item[:3] + ["autre"] * changed + item[3 + changed :] for item in items]
    texts = [
        prose(rng, rng.randrange(60)) + quotes[i % 3] + prose(rng, rng.randrange(60))
        for i in range(600)
    ]
    texts += [prose(rng, 30) + item[::-1] for item in items]

    leaks_df = decontamination.find_leaks(
        documents(spark, map(" ".join, texts)),
        benchmark(spark, map(" ".join, items)),
        Search(rank=rank),
    )

    pairs = sorted(collect_rows(leaks_df.select("doc_id", "item_id")))
    assert len(pairs) == 600 and pairs == [(i, i % 3) for i in range(600)]


def test_ignores_reordered_words_and_detects_leak_at_end_of_long_text(spark):
    item = generate_paragraph("item", 30)
    texts = [
        " ".join(reversed(item.split())),
        f"{LONG_TEXT} {item.upper().replace(' ', ', ')}",
        None,
        "",
        "ab cd",
    ]

    report_df = decontamination.contamination_report(
        documents(spark, texts), benchmark(spark, [item, "ab cd", None])
    )

    assert collect_column_by_id(report_df, "contaminated") == [
        False,
        True,
        False,
        False,
        False,
    ]


@pytest.mark.parametrize("stated_in", ["column", "text"])
def test_flags_loose_paraphrase_only_when_answer_is_present(spark, stated_in):
    question = generate_paragraph("question", 24)
    paraphrase = " ".join(
        word if i % 2 else "autre" for i, word in enumerate(question.split())
    )
    docs_df = documents(
        spark,
        [
            f"{paraphrase}? It is Lake Made-Up.",
            f"{paraphrase}? Nobody knows.",
            "Lake Made-Up is deep.",
        ],
    )
    benchmark_dfs = {
        "column": create_small_df(
            spark,
            [(0, question, "lake made up")],
            "item_id long, text string, answer string",
        ),
        "text": benchmark(spark, [f"{question}\nAnswer: lake made up"]),
    }

    leaks_df = decontamination.find_leaks(docs_df, benchmark_dfs[stated_in])

    assert collect_rows(leaks_df.select("doc_id", "lcs_share", "answer_found")) == [
        (0, 0.5, True)
    ]


def test_detects_excerpt_from_very_long_item(spark):
    texts = [
        " ".join(LONG_TEXT.split()[30_000:30_100]),
        LONG_TEXT,
        generate_paragraph("clean", 3000),
    ]

    leaks_df = decontamination.find_leaks(
        documents(spark, texts), benchmark(spark, [LONG_TEXT])
    )

    assert sorted(collect_rows(leaks_df.select("doc_id", "item_id"))) == [
        (0, 0),
        (1, 0),
    ]


def test_detects_13_gram_overlap_at_any_item_offset(spark):
    rng = random.Random(0)
    items = [prose(rng, size) for size in (40, 96, 250)]
    ngrams = [
        (item_id, item[start : start + size])
        for item_id, item in enumerate(items)
        for size in (12, 13, 57, 67)
        for start in range(len(item) - size + 1)
    ]
    texts = [
        prose(rng, rng.randrange(40), "ru")
        + ngram
        + prose(rng, rng.randrange(40), "ru")
        for _, ngram in ngrams
    ]
    # Matches must not span document boundaries.
    texts += [items[0][:8], items[0][8:16]]

    leaks_df = decontamination.find_leaks(
        documents(spark, map(" ".join, texts)), benchmark(spark, map(" ".join, items))
    )

    pairs = sorted(collect_rows(leaks_df.select("doc_id", "item_id")))
    expected = [
        (doc_id, item_id)
        for doc_id, (item_id, ngram) in enumerate(ngrams)
        if len(ngram) >= 13
    ]
    assert len(pairs) == len(expected) and pairs == expected


def test_empty_benchmark_flags_no_documents(spark):
    report_df = decontamination.contamination_report(
        documents(spark, [generate_paragraph(0, 50)]), benchmark(spark, [])
    )

    assert collect_rows(report_df) == [(0, False, "", 0.0, 0.0)]


def test_distributed_svd_approximates_dense_svd(spark):
    rng = random.Random(0)
    topics = [prose(rng, 15) for _ in range(6)]
    texts = [
        " ".join(rng.choices(rng.choice(topics), k=40) + prose(rng, 10))
        for _ in range(220)
    ]
    codes = word_codes(pa.array(texts)).to_pylist()
    corpus_df = create_small_df(spark, zip(codes[20:]), "codes binary").repartition(5)
    counts = count_passage_frequencies(corpus_df)
    item_terms = split_passages(codes[:20]).terms
    matrix = TermMatrix.over(item_terms, counts)

    basis = compute_right_singular_vectors(
        corpus_df, int(counts[0]), item_terms, matrix, rank=6, power_passes=2
    )

    def build_dense_matrix(passage_terms):
        rows = [
            np.isin(matrix.vocabulary, terms) / np.linalg.norm(matrix.idf[terms])
            for terms in passage_terms
        ]
        return (
            np.array(rows) * matrix.idf[matrix.vocabulary] / np.sqrt(len(passage_terms))
        )

    dense_matrix = np.vstack(
        [
            build_dense_matrix(item_terms),
            build_dense_matrix(split_passages(codes[20:]).terms),
        ]
    )
    assert basis.T @ basis == pytest.approx(np.eye(6), abs=1e-9)
    assert np.linalg.norm(dense_matrix @ basis, axis=0) == pytest.approx(
        np.linalg.svd(dense_matrix, compute_uv=False)[:6], rel=0.03
    )


def test_bit_parallel_lcs_matches_dynamic_programming():
    rng = random.Random(0)
    for _ in range(300):
        left, right = (rng.choices(range(5), k=rng.randrange(1, 90)) for _ in range(2))
        item = Item(0, np.array(left, np.uint32).tobytes(), b"")
        assert item.common_subsequence(right) == common_subsequence(left, right)
