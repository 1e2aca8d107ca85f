"""Span model training on a bounded sample. Training and inference share the same feature expressions."""

from functools import lru_cache
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deedbook.llm.pii.boosting import BoostedTrees
from deedbook.llm.pii.candidates import KINDS, candidates
from deedbook.llm.pii.examples import generate_labelled_examples
from deedbook.llm.pii.features import features
from deedbook.llm.support.calibration import Calibration, recall_threshold
from deedbook.llm.support.columns import sanitize_text

DEFAULT_NUM_EXAMPLES = 8000

# Texts are hashed into this many folds; one fold is held out from training for calibration.
_NUM_FOLDS = 4


class SpanModel(NamedTuple):
    """Classifies a candidate as PII if its calibrated probability meets the threshold for its kind."""

    trees: BoostedTrees
    calibration: Calibration
    thresholds: dict[str, float]


def fit_span_model(
    labelled: DataFrame, recall: float = 0.98, sample_size: int = 50_000
) -> SpanModel:
    """Fit a model on rows of ``text`` and ``spans`` (``kind``, ``start``, ``end``). All PII must be labelled.

    Up to ``sample_size`` candidates are sampled by text hash. A candidate is positive if it is contained in
    a span of the same kind. Each kind's threshold is tuned to the target ``recall`` on its held-out positives.
    """
    candidate = F.col("candidate")

    def contains_candidate(span: Column) -> Column:
        return (
            (span.kind == candidate.kind)
            & (span.start <= candidate.start)
            & (candidate.end <= span.end)
        )

    candidates_df = labelled.select(
        F.xxhash64("text"), "spans", F.explode(candidates(sanitize_text()))
    )
    candidates_df = candidates_df.toDF("lot", "spans", "candidate")
    label = F.coalesce(F.exists("spans", contains_candidate), F.lit(False))
    examples = candidates_df.select(
        "lot",
        features(candidate).alias("features"),
        label.alias("label"),
        "candidate.kind",
    )
    sample = examples.orderBy("lot", "features", "label").take(sample_size)
    if len({(row.lot % _NUM_FOLDS == 0, row.label) for row in sample}) < 4:
        raise ValueError(
            "There are too few labelled texts: both training and calibration need right and wrong spans"
        )

    text_hashes, feature_matrix, labels, kinds = (
        np.array(column) for column in zip(*sample)
    )
    held_out = text_hashes % _NUM_FOLDS == 0
    trees = BoostedTrees.fit(feature_matrix[~held_out], labels[~held_out])
    margins, labels, kinds = (
        trees.margins(feature_matrix[held_out]),
        labels[held_out],
        kinds[held_out],
    )
    calibration = Calibration.fit(margins, labels)
    probabilities = calibration.probabilities(margins)
    thresholds = {
        kind: recall_threshold(probabilities[labels & (kinds == kind)], recall)
        for kind in KINDS
    }
    return SpanModel(trees, calibration, thresholds)


@lru_cache(1)
def default_model(spark: SparkSession) -> SpanModel:
    """Return the model trained on synthetic examples, fitted once per session."""
    return fit_span_model(generate_labelled_examples(spark, DEFAULT_NUM_EXAMPLES))
