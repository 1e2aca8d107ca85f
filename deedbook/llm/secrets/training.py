"""Train the network on a bounded sample of labelled findings and select its decision threshold."""

from collections.abc import Sequence
from functools import cache
from typing import NamedTuple
from zlib import crc32

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deedbook.llm.secrets.candidates import Finding
from deedbook.llm.secrets.examples import generate_labelled_findings
from deedbook.llm.secrets.network import Network, build_frames
from deedbook.llm.support.calibration import Calibration, recall_threshold
from deedbook.llm.support.columns import sanitize_text

DEFAULT_NUM_EXAMPLES = 24_000

_NUM_FOLDS = 5
_STEPS, _BATCH, _RATE = 1000, 64, 0.01
_MOMENTUM, _SCALE_MOMENTUM = 0.9, 0.99


class SecretModel(NamedTuple):
    """Classifier that flags a candidate as a secret when its calibrated probability is at least ``threshold``."""

    network: Network
    calibration: Calibration
    threshold: float

    def probabilities(self, findings: Sequence[Finding]) -> np.ndarray:
        return self.calibration.probabilities(self.network.margins(findings))


def fit_secret_model(
    labelled_df: DataFrame, recall: float = 0.99, sample_size: int = 50_000
) -> SecretModel:
    """Fit a model on at most ``sample_size`` distinct rows of ``before``, ``value``, ``after`` and ``is_secret``.

    Unlabelled rows are dropped and the rest are sampled by hash. A fifth of the sample is held out to calibrate
    the probabilities and to lower the threshold from 0.5 until holdout recall reaches ``recall``.
    """
    examples_df = labelled_df.filter("is_secret IS NOT NULL")
    examples_df = examples_df.select(
        *(sanitize_text(name).alias(name) for name in Finding._fields),
        F.col("is_secret").cast("boolean"),
    )
    sample = (
        examples_df.distinct()
        .orderBy(F.xxhash64(*examples_df.columns))
        .take(sample_size)
    )
    return _fit_model([(Finding(*row[:-1]), row.is_secret) for row in sample], recall)


@cache
def default_model(recall: float = 0.99) -> SecretModel:
    """Return a model trained on synthetic findings, cached per process."""
    return _fit_model(generate_labelled_findings(DEFAULT_NUM_EXAMPLES), recall)


def _fit_model(examples: list[tuple[Finding, bool]], recall: float) -> SecretModel:
    train_set, holdout_set = [], []
    for finding, is_secret in examples:
        # Keep all occurrences of a secret in the same split; leakage would inflate holdout recall.
        split_hash = crc32((finding.value if is_secret else "".join(finding)).encode())
        (train_set if split_hash % _NUM_FOLDS else holdout_set).append(
            (finding, is_secret)
        )
    if any(
        len({label for _, label in split}) < 2 for split in (train_set, holdout_set)
    ):
        raise ValueError(
            "There are too few labelled findings: both training and calibration need both labels"
        )

    findings, labels = zip(*train_set)
    frames, finding_indices = build_frames(findings)
    network = _train_network(frames, np.array(labels, np.float32)[finding_indices])

    findings, labels = zip(*holdout_set)
    margins = network.margins(findings)
    labels = np.array(labels)
    calibration = Calibration.fit(margins, labels)
    return SecretModel(
        network,
        calibration,
        recall_threshold(calibration.probabilities(margins[labels]), recall),
    )


def _train_network(frames: np.ndarray, labels: np.ndarray) -> Network:
    """Train with Adam (Kingma and Ba, 2015), decaying the learning rate linearly to 0."""
    rng = np.random.default_rng(0)
    network = Network.untrained(rng)
    first_moments, second_moments = (
        [np.zeros_like(weights) for weights in network] for _ in range(2)
    )
    for step in range(1, _STEPS + 1):
        batch_indices = rng.integers(len(frames), size=_BATCH)
        step_size = (
            _RATE
            * (1 - step / _STEPS)
            * np.sqrt(1 - _SCALE_MOMENTUM**step)
            / (1 - _MOMENTUM**step)
        )
        gradients = network.gradients(frames[batch_indices], labels[batch_indices])
        for weights, gradient, first_moment, second_moment in zip(
            network, gradients, first_moments, second_moments
        ):
            first_moment += (1 - _MOMENTUM) * (gradient - first_moment)
            second_moment += (1 - _SCALE_MOMENTUM) * (
                gradient * gradient - second_moment
            )
            weights -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
    return network
