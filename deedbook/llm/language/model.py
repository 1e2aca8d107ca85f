"""The nearest-centroid language classifier and DataFrame inference."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from deedbook.llm.language.vectors import count_ngrams, to_tfidf_vectors
from deedbook.llm.support.columns import sanitize_text
from deedbook.llm.support.tasks import make_arrow_udf

UNDETERMINED = "und"
NUM_LENGTH_BUCKETS = 32

_PREDICTION_TYPE = pa.struct(
    {"lang_pred": pa.string(), "score": pa.float64(), "rejected": pa.bool_()}
)


class LanguageModel(NamedTuple):
    """A fitted classifier in which ``centroids[i]`` belongs to ``languages[owners[i]]``.

    ``limits`` holds, per language and length bucket, the cosine similarity below which a text is rejected. It varies
    by length because a short text is further from every centroid than an equally typical long one.
    """

    languages: tuple[str, ...]
    idf: np.ndarray
    centroids: np.ndarray
    owners: np.ndarray
    limits: np.ndarray

    def cosines(self, counts: np.ndarray) -> np.ndarray:
        """Return the cosine similarity of each text to the nearest centroid of each language."""
        similarities = to_tfidf_vectors(counts, self.idf) @ self.centroids.T
        return np.maximum.reduceat(
            similarities,
            np.searchsorted(self.owners, range(len(self.languages))),
            axis=1,
        )


def length_bucket(letter_counts: np.ndarray) -> np.ndarray:
    return np.log2(np.maximum(letter_counts, 1)).astype(np.int64)


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add or replace ``lang_pred``, ``score`` and ``rejected``, using only the full ``text`` as input.

    ``lang_pred`` is the language of the nearest centroid, with ties broken by name, and ``score`` is the cosine
    similarity to it. A text is ``rejected`` if its score is below the model's threshold. Null texts and texts without
    letters are rejected as ``und`` with score 0, as is every text if the model has no languages. Requires no shuffle
    and preserves all rows, including duplicates. Empty input gives empty output.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def predict_batch(texts: pa.Array) -> pa.Array:
        ngram_blocks = count_ngrams(texts)
        return pa.concat_arrays(
            [
                _predict_languages(broadcast_model.value, counts, letter_counts)
                for _, counts, letter_counts in ngram_blocks
            ]
        )

    # Mark the UDF nondeterministic to prevent filter pushdown on the prediction, which would evaluate it twice.
    prediction = make_arrow_udf(
        docs.sparkSession, predict_batch, _PREDICTION_TYPE
    ).asNondeterministic()(sanitize_text())
    predictions_df = docs.withColumn("lang_pred", prediction)
    return predictions_df.withColumns(
        {
            field.name: predictions_df["lang_pred"][field.name]
            for field in _PREDICTION_TYPE
        }
    )


def _predict_languages(
    model: LanguageModel, counts: np.ndarray, letter_counts: np.ndarray
) -> pa.Array:
    if not model.languages:
        return pa.array(
            [(UNDETERMINED, 0.0, True)] * len(letter_counts), _PREDICTION_TYPE
        )
    cosines = model.cosines(counts)
    language_ids = cosines.argmax(axis=1)
    scores = cosines.max(axis=1).astype(np.float64).clip(0, 1).round(4)
    labels = np.where(
        letter_counts > 0, np.array(model.languages, object)[language_ids], UNDETERMINED
    )
    rejected = (letter_counts == 0) | (
        scores < model.limits[language_ids, length_bucket(letter_counts)]
    )
    return pa.StructArray.from_arrays(
        [pa.array(labels, pa.string()), scores, rejected], type=_PREDICTION_TYPE
    )
