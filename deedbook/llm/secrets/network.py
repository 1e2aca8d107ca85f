"""A small character-level CNN (based on Kim, 2014), with forward and backward passes.

A *frame* is a fixed-width input holding a value's left context, a chunk of the value, and its right context. Long
values span several frames, whose logits are averaged. Characters are embedded and convolved; each feature map is
max-pooled per region of the frame and mean-pooled over the value; one hidden layer then produces the logit.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from deedbook.llm.secrets.candidates import AFTER_CHARS, BEFORE_CHARS, Finding
from deedbook.llm.support.calibration import sigmoid

VALUE_CHARS = 48
FRAME_CHARS = BEFORE_CHARS + VALUE_CHARS + AFTER_CHARS

# ASCII plus one out-of-vocabulary token for all other characters.
_VOCAB_SIZE = 129
_EMBEDDING = 12
_KERNEL = 5
_FILTERS = 48
_HIDDEN = 32
_NUM_POSITIONS = FRAME_CHARS - _KERNEL + 1
_VALUE_REGION = slice(
    BEFORE_CHARS - _KERNEL // 2, BEFORE_CHARS + VALUE_CHARS - _KERNEL // 2
)
_POOLING_REGIONS = (
    slice(0, _VALUE_REGION.start // 2),
    slice(_VALUE_REGION.start // 2, _VALUE_REGION.start),
    _VALUE_REGION,
    slice(_VALUE_REGION.stop, _NUM_POSITIONS),
)
_POOLED_DIM = (len(_POOLING_REGIONS) + 1) * _FILTERS
_FRAME_BATCH_SIZE = 256


def build_frames(findings: Sequence[Finding]) -> tuple[np.ndarray, np.ndarray]:
    """Return encoded frames that fully cover each finding, and the finding index of each frame."""
    frames, finding_indices = [], []
    for finding_idx, (before, value, after) in enumerate(findings):
        before = before[-BEFORE_CHARS:].rjust(BEFORE_CHARS, "\0")
        after = after[:AFTER_CHARS].ljust(AFTER_CHARS, "\0")
        last_start = max(len(value) - VALUE_CHARS, 0)
        for start in (*range(0, last_start, VALUE_CHARS), last_start):
            frames.append(
                before
                + value[start : start + VALUE_CHARS].ljust(VALUE_CHARS, "\0")
                + after
            )
            finding_indices.append(finding_idx)
    code_points = np.frombuffer("".join(frames).encode("utf-32-le"), np.uint32)
    return np.minimum(code_points, _VOCAB_SIZE - 1).astype(np.uint8).reshape(
        -1, FRAME_CHARS
    ), np.array(finding_indices, np.int64)


class Network(NamedTuple):
    embedding: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def untrained(cls, rng: np.random.Generator) -> Network:
        weights = [rng.standard_normal((_VOCAB_SIZE, _EMBEDDING)) / 2]
        for fan_in, fan_out in (
            (_KERNEL * _EMBEDDING, _FILTERS),
            (_POOLED_DIM, _HIDDEN),
            (_HIDDEN, 1),
        ):
            weights += [
                rng.standard_normal((fan_in, fan_out)) / np.sqrt(fan_in),
                np.zeros(fan_out),
            ]
        return cls(*(array.astype(np.float32) for array in weights))

    def margins(self, findings: Sequence[Finding]) -> np.ndarray:
        """Return the uncalibrated log odds that each finding is a secret."""
        frames, finding_indices = build_frames(findings)
        batches = np.array_split(frames, len(frames) // _FRAME_BATCH_SIZE + 1)
        return np.bincount(
            finding_indices,
            np.concatenate([self.layers(batch)[-1] for batch in batches]),
        ) / np.bincount(finding_indices)

    def layers(self, frames: np.ndarray) -> tuple[np.ndarray, ...]:
        """Run the forward pass; return input patches, feature maps, pooled features, hidden activations and logits."""
        patches = self.embedding.take(
            np.lib.stride_tricks.sliding_window_view(frames, _KERNEL, axis=1), axis=0
        )
        patches = patches.reshape(-1, _KERNEL * _EMBEDDING)
        feature_maps = np.maximum(patches @ self.filters + self.filter_bias, 0).reshape(
            -1, _NUM_POSITIONS, _FILTERS
        )
        pooled = np.hstack(
            [
                *(feature_maps[:, region].max(axis=1) for region in _POOLING_REGIONS),
                feature_maps[:, _VALUE_REGION].mean(axis=1),
            ]
        )
        hidden = np.maximum(pooled @ self.hidden + self.hidden_bias, 0)
        return (
            patches,
            feature_maps,
            pooled,
            hidden,
            (hidden @ self.output + self.output_bias)[:, 0],
        )

    def gradients(self, frames: np.ndarray, labels: np.ndarray) -> Network:
        """Compute the gradients of the mean logistic loss by backpropagation."""
        patches, feature_maps, pooled, hidden, logits = self.layers(frames)
        grad_logits = (sigmoid(logits) - labels)[:, None] / len(frames)
        grad_hidden = grad_logits @ self.output.T * (hidden > 0)
        *grad_max_pools, grad_mean_pool = np.split(
            (grad_hidden @ self.hidden.T)[:, None], len(_POOLING_REGIONS) + 1, axis=2
        )

        grad_maps = np.zeros_like(feature_maps)
        for region, grad_max_pool in zip(_POOLING_REGIONS, grad_max_pools):
            np.put_along_axis(
                grad_maps[:, region],
                feature_maps[:, region].argmax(axis=1, keepdims=True),
                grad_max_pool,
                axis=1,
            )
        grad_maps[:, _VALUE_REGION] += grad_mean_pool / VALUE_CHARS
        grad_maps = (grad_maps * (feature_maps > 0)).reshape(-1, _FILTERS)

        grad_chars = np.zeros((*frames.shape, _EMBEDDING), feature_maps.dtype)
        for shift, filters in enumerate(np.split(self.filters, _KERNEL)):
            grad_chars[:, shift : shift + _NUM_POSITIONS] += (
                grad_maps @ filters.T
            ).reshape(-1, _NUM_POSITIONS, _EMBEDDING)
        grad_embedding = [
            np.bincount(frames.ravel(), grad_channel, _VOCAB_SIZE)
            for grad_channel in grad_chars.reshape(-1, _EMBEDDING).T
        ]
        return Network(
            np.stack(grad_embedding, axis=1),
            *(patches.T @ grad_maps, grad_maps.sum(axis=0)),
            *(pooled.T @ grad_hidden, grad_hidden.sum(axis=0)),
            *(hidden.T @ grad_logits, grad_logits.sum(axis=0)),
        )
