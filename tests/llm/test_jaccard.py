"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from collections import Counter
from itertools import combinations

import pytest

from deedbook.llm import jaccard, queries, sql
from deedbook.llm.jaccard import verification
from tests.llm.corpus import (
    LONG_TEXT,
    documents,
    measure_max_task_shuffle_rows,
    make_edge_case_rows,
    generate_paragraph,
    prose,
)
from tests.support import assert_same_rows, assert_same_table, collect_rows, run_sql

# Small enough that a few hundred texts trigger large-group handling and collide in the counters.
SMALL_LIMITS = {"counters": 64, "crowd": 3, "cell_texts": 4}


def get_shingles(text, width):
    words = (text or "").encode().lower().split()
    return (
        {tuple(words[i : i + width]) for i in range(max(len(words) - width + 1, 1))}
        if words
        else set()
    )


def brute_force_similar_pairs(texts, width, percent):
    shingle_sets = [get_shingles(text, width) for text in texts]
    for a, b in combinations(range(len(shingle_sets)), 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if overlap and 100 * overlap >= percent * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ):
            yield a, b


def brute_force_clusters(texts, width, percent):
    clusters = [{i} for i in range(len(texts))]
    for a, b in brute_force_similar_pairs(texts, width, percent):
        for member in (merged := clusters[a] | clusters[b]):
            clusters[member] = merged
    return [
        (i, len(get_shingles(texts[i], width)), min(cluster), len(cluster))
        for i, cluster in enumerate(clusters)
    ]


def generate_near_duplicates(seed):
    """Generate texts by randomly editing earlier ones, so that many pairs fall near any similarity threshold."""
    rng = random.Random(seed)
    texts = [prose(rng, length) for length in (1, 2, 4, 12, 30, 30, 60, 120)]
    for _ in range(250):
        words = list(rng.choice(texts))
        for _ in range(rng.randrange(3)):
            start = rng.randrange(len(words) + 1)
            words[start : start + rng.randrange(3)] = prose(rng, rng.randrange(3))
        texts.append(words)
    return [rng.choice([" ", "\n", " \t"]).join(words).title() for words in texts]


def test_sample_clusters_match_reference_sql(spark, data_dir):
    assert_same_table(
        queries.jaccard_join(spark, data_dir), run_sql(data_dir, sql.JACCARD_CLASSES)
    )


@pytest.mark.parametrize(
    ("width", "percent", "shape"),
    [(3, 90, SMALL_LIMITS), (5, 80, {}), (1, 50, SMALL_LIMITS)],
)
def test_clusters_match_brute_force(spark, width, percent, shape):
    texts = generate_near_duplicates(percent)

    clusters_df = jaccard.similarity_classes(
        documents(spark, texts), jaccard.Similarity(width, percent, **shape)
    )

    assert sorted(collect_rows(clusters_df)) == brute_force_clusters(
        texts, width, percent
    )


def test_finds_all_similar_pairs_of_distinct_texts(spark):
    texts = generate_near_duplicates(0)

    pairs_df, members_df = jaccard.similar_pairs(
        documents(spark, texts), jaccard.Similarity(2, 75, **SMALL_LIMITS)
    )

    text_by_id = {
        text_id: texts[doc_id] for doc_id, text_id in collect_rows(members_df)
    }
    expected = {
        frozenset((texts[a], texts[b]))
        for a, b in brute_force_similar_pairs(texts, 2, 75)
        if texts[a] != texts[b]
    }
    actual = [frozenset(map(text_by_id.get, pair)) for pair in collect_rows(pairs_df)]
    assert set(actual) == expected and len(actual) == len(expected)


def test_handles_edge_case_rows_and_threshold_boundary(spark):
    words = [f"w{i}" for i in range(12)]
    extra_texts = {
        # Sharing 9 of 10 shingles meets the threshold; 8 of 9 does not.
        60: " ".join(words),
        61: "\x0b".join(words[:11]).upper(),
        62: " ".join(words[:10]),
        63: "É",
        64: "é",
        65: LONG_TEXT + " end",
        66: generate_paragraph(3, 60),
    }
    rows = make_edge_case_rows() + [
        {"doc_id": doc_id, "text": text} for doc_id, text in extra_texts.items()
    ]

    clusters_df = jaccard.similarity_classes(
        documents(spark, rows), jaccard.Similarity(3, 90)
    )

    singletons = [
        (doc_id, doc_id, 1) for doc_id in (0, 1, 2, 3, 4, 5, 6, None, 50, 62, 63, 64)
    ]
    clustered = [
        (7, 7),
        (65, 7),
        (50, 50),
        (50, 50),
        (60, 60),
        (61, 60),
        (66, 66),
        (None, 66),
    ]
    assert_same_rows(
        collect_rows(clusters_df.drop("n_shingles")),
        singletons + [(*pair, 2) for pair in clustered],
    )


def test_deduplication_keeps_lowest_doc_id_per_cluster(spark):
    texts = generate_near_duplicates(1)

    deduplicated_df = jaccard.drop_near_duplicates(documents(spark, texts)).select(
        "doc_id", "text"
    )

    assert sorted(collect_rows(deduplicated_df)) == sorted(
        {(row[2], texts[row[2]]) for row in brute_force_clusters(texts, 5, 80)}
    )


def test_large_duplicate_clusters_scale_linearly_without_shuffle_skew(
    spark, monkeypatch
):
    rng, cluster_size = random.Random(0), 1500
    words = prose(rng, 80)
    near_duplicates = [" ".join([*words, f"edition{i}"]) for i in range(cluster_size)]
    texts = [
        *near_duplicates,
        *[generate_paragraph("copied", 20)] * cluster_size,
        *(generate_paragraph(i, 20) for i in range(cluster_size)),
    ]
    request_dfs = []
    original_fn = verification._gathered
    monkeypatch.setattr(
        verification,
        "_gathered",
        lambda request_df, rows: request_dfs.append(request_df)
        or original_fn(request_df, rows),
    )

    def run():
        clusters_df = jaccard.similarity_classes(
            documents(spark, texts).repartition(8), jaccard.Similarity(3, 90)
        )
        assert Counter(row.component_size for row in clusters_df.collect()) == {
            cluster_size: 2 * cluster_size,
            1: cluster_size,
        }

    assert measure_max_task_shuffle_rows(spark, run) < cluster_size
    assert max(request_df.count() for request_df in request_dfs) < 2 * cluster_size
