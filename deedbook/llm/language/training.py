"""Model training. IDF weights and rejection thresholds use all labelled texts; centroids are fitted on a sample."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deedbook.llm.language.model import NUM_LENGTH_BUCKETS, LanguageModel, length_bucket
from deedbook.llm.language.vectors import (
    NUM_FEATURES,
    count_ngrams,
    l2_normalize,
    to_tfidf_vectors,
)
from deedbook.llm.support.columns import sanitize_text
from deedbook.llm.support.tasks import Batches, sum_over_partitions

# Caps the size of the broadcast model at 64 MB.
MOST_CENTROIDS = 1024

_CLUSTERING_PASSES = 10
# Smaller clusters hold only a few outliers, and their centroids would give high scores to junk text.
_LEAST_CLUSTER_SHARE = 0.05
_USUAL_DEVIATIONS = 5


def fit_language_model(
    labelled_df: DataFrame,
    num_centroids: int = 4,
    sample_size: int = 500,
    min_score_ratio: float = 0.5,
) -> LanguageModel:
    """Fit a model on ``text`` and ``lang``, skipping rows with a null language or no letters.

    Each language gets up to ``num_centroids`` centroids, fitted by spherical k-means on a hash-based sample of at
    most ``sample_size`` distinct texts. The model rejects a text whose cosine similarity is both below
    ``min_score_ratio`` times the mean for its language and length, and five standard deviations below that mean.
    If there are no usable rows, the model has no languages.
    """
    train_df = labelled_df.select(
        F.col("lang").cast("string"), sanitize_text().alias("text")
    )
    train_df = train_df.filter(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")
    )
    max_languages = MOST_CENTROIDS // num_centroids
    distinct_counts = dict(
        sorted(
            train_df.groupBy("lang")
            .agg(F.approx_count_distinct("text"))
            .take(max_languages + 1)
        )
    )
    if len(distinct_counts) > max_languages:
        raise ValueError(
            f"With {num_centroids} centroids each, a model holds at most {max_languages} languages"
        )
    if not distinct_counts:
        return LanguageModel((), *[np.empty(0)] * 4)

    train_df = train_df.select(
        (F.array_position(F.lit(list(distinct_counts)), F.col("lang")) - 1).alias(
            "language"
        ),
        "text",
    )
    idf = _compute_idf(train_df)
    language_ids, centroids = _fit_centroids(
        train_df, list(distinct_counts.values()), idf, num_centroids, sample_size
    )
    model = LanguageModel(
        tuple(distinct_counts), idf, centroids, language_ids, np.empty(0)
    )
    return model._replace(
        limits=np.array(
            [
                _compute_thresholds(*moments, min_score_ratio)
                for moments in zip(*_compute_cosine_moments(train_df, model))
            ]
        )
    )


def spherical_k_means(vectors: np.ndarray, count: int) -> np.ndarray:
    """Cluster unit vectors into at most ``count`` unit centroids, using k-means++ style initialization."""
    rng = np.random.default_rng(0)
    centroids = l2_normalize(vectors.sum(axis=0, keepdims=True))
    for _ in range(min(count, len(vectors)) - 1):
        distances = np.maximum(
            1 - (vectors @ centroids.T).max(axis=1).astype(np.float64), 1e-12
        )
        seed = vectors[rng.choice(len(vectors), p=distances / distances.sum())]
        # Average the seed with its neighbours: a single text is too noisy to attract points from the mean centroid.
        neighbours = np.argsort(-(vectors @ seed), kind="stable")[
            : len(vectors) // count + 1
        ]
        centroids = np.vstack(
            [centroids, l2_normalize(vectors[neighbours].sum(axis=0, keepdims=True))]
        )
    for _ in range(_CLUSTERING_PASSES):
        membership = (vectors @ centroids.T).argmax(axis=1) == np.arange(
            len(centroids)
        )[:, None]
        cluster_sizes = membership.sum(axis=1)
        is_large_enough = cluster_sizes >= min(
            cluster_sizes.max(), _LEAST_CLUSTER_SHARE * len(vectors)
        )
        centroids = l2_normalize(
            membership[is_large_enough].astype(np.float32) @ vectors
        )
    return centroids


def _compute_idf(rows: DataFrame) -> np.ndarray:
    def count_partition(batches: Batches) -> np.ndarray:
        doc_freqs = np.zeros(NUM_FEATURES + 1, np.int64)
        for batch in batches:
            doc_freqs[-1] += batch.num_rows
            for _, counts, _ in count_ngrams(batch["text"]):
                doc_freqs[:-1] += (counts > 0).sum(axis=0, dtype=np.int16)
        return doc_freqs

    doc_freqs = sum_over_partitions(
        rows.select("text"), count_partition, (NUM_FEATURES + 1,)
    )
    return (1 + np.log((1 + doc_freqs[-1]) / (1 + doc_freqs[:-1]))).astype(np.float32)


def _fit_centroids(
    rows: DataFrame,
    distinct_counts: list[int],
    idf: np.ndarray,
    num_centroids: int,
    sample_size: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each centroid's language ID and the centroids, sorted by language. Only sampled texts are shuffled."""
    # Oversample to allow for approximate counts and sampling variance.
    sample_fractions = F.lit(
        [1.25 * (sample_size + 32) / count for count in distinct_counts]
    )
    normalized_hash = F.shiftrightunsigned(F.xxhash64("text"), 1) / float(1 << 63)
    sample_df = (
        rows.withColumn("lot", normalized_hash)
        .filter(F.col("lot") < sample_fractions[F.col("language")])
        .distinct()
    )

    def cluster_language(group: pa.Table) -> pa.Table:
        texts = group.sort_by("lot")["text"][:sample_size].combine_chunks()
        vectors = np.concatenate(
            [to_tfidf_vectors(counts, idf) for _, counts, _ in count_ngrams(texts)]
        )
        centroids = spherical_k_means(vectors, num_centroids)
        return pa.table(
            {"language": group["language"][:1], "centres": [centroids.tobytes()]}
        )

    centroid_rows = sorted(
        sample_df.groupBy("language")
        .applyInArrow(cluster_language, "language long, centres binary")
        .collect()
    )
    centroids = [
        np.frombuffer(row.centres, np.float32).reshape(-1, NUM_FEATURES)
        for row in centroid_rows
    ]
    return np.repeat(
        [row.language for row in centroid_rows], [len(matrix) for matrix in centroids]
    ), np.concatenate(centroids)


def _compute_cosine_moments(rows: DataFrame, model: LanguageModel) -> np.ndarray:
    """Compute the count, sum and sum of squares of similarity to the true language, per language and length bucket."""
    broadcast_model = rows.sparkSession.sparkContext.broadcast(model)
    shape = (3, len(model.languages), NUM_LENGTH_BUCKETS)

    def accumulate_moments(batches: Batches) -> np.ndarray:
        moments = np.zeros(shape)
        for batch in batches:
            for row_offset, counts, letter_counts in count_ngrams(batch["text"]):
                language_ids = batch["language"].to_numpy()[
                    row_offset : row_offset + len(letter_counts)
                ]
                cosines = broadcast_model.value.cosines(counts)[
                    np.arange(len(language_ids)), language_ids
                ]
                for power, sums in enumerate(moments):
                    np.add.at(
                        sums,
                        (language_ids, length_bucket(letter_counts)),
                        cosines.astype(np.float64) ** power,
                    )
        return moments

    return sum_over_partitions(rows, accumulate_moments, shape)


def _compute_thresholds(
    counts: np.ndarray,
    sums: np.ndarray,
    sum_squares: np.ndarray,
    min_score_ratio: float,
) -> np.ndarray:
    """Compute one language's threshold per length bucket, scaling by sqrt(length) below its shortest texts."""
    buckets = np.arange(NUM_LENGTH_BUCKETS)
    observed = np.flatnonzero(counts)
    mean = sums[observed] / counts[observed]
    stddev = np.sqrt(
        np.maximum(sum_squares[observed] / counts[observed] - mean * mean, 0)
    )
    thresholds = np.minimum(min_score_ratio * mean, mean - _USUAL_DEVIATIONS * stddev)
    return np.interp(buckets, observed, thresholds) * 2 ** (
        np.minimum(buckets - observed[0], 0) / 2
    )
