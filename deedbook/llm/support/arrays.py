"""Vectorized text processing with NumPy arrays of characters, words and word n-grams."""

import sys
import unicodedata
from collections.abc import Iterator
from functools import cache
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Small enough for one block's arrays to fit in a CPU core's cache.
BLOCK_BYTES = 1 << 18

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
# Kana and ideographs are written without spaces, so each character counts as a word.
_CJK_CODE_POINTS = range(0x3040, 0xA000)


class TokenizedTexts(NamedTuple):
    """Word tokens for a batch of texts. The tokens of text ``i`` are at ``bounds[i]:bounds[i + 1]``.

    ``starts`` and ``ends`` are offsets into the concatenated texts, where text ``i`` begins at ``origins[i]``.
    """

    hashes: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    origins: np.ndarray


def blocks(values: pa.Array, max_rows: int = 4096) -> Iterator[tuple[int, pa.Array]]:
    """Split a string or binary array into whole-row blocks of about ``BLOCK_BYTES``; yield (start row, block)."""
    sizes = np.maximum(
        pc.binary_length(values).fill_null(0).to_numpy(), BLOCK_BYTES // max_rows
    )
    block_starts = np.flatnonzero(
        np.diff(np.cumsum(sizes, dtype=np.int64) // BLOCK_BYTES, prepend=-1)
    )
    for start, end in pairwise([*block_starts.tolist(), len(values)]):
        yield start, values.slice(start, end - start)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function on 64-bit integers."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def lengths_to_offsets(lengths) -> np.ndarray:
    """Convert the lengths of consecutive segments to start offsets, followed by the final end offset."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def ranges(starts, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def to_list_array(arrays: list[np.ndarray], dtype: type) -> pa.ListArray:
    """Build an Arrow list array with one row per NumPy array."""
    values = (
        np.concatenate(arrays).astype(dtype, copy=False)
        if arrays
        else np.empty(0, dtype)
    )
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets([len(array) for array in arrays]), pa.int32()),
        values,
    )


def tokenize_whitespace(texts: pa.Array) -> TokenizedTexts:
    """Tokenize on ASCII whitespace, lowercasing only A-Z. Offsets are in bytes."""
    encoded = texts.cast(pa.large_binary()).to_pylist()
    code_units = np.frombuffer(b" ".join([b"", *encoded, b" " * 8]).lower(), np.uint8)
    is_word_char = (code_units != ord(" ")) & (
        (code_units < ord("\t")) | (code_units > ord("\r"))
    )
    boundaries = np.flatnonzero(is_word_char[1:] != is_word_char[:-1]) + 1
    return _hash_words(
        code_units, boundaries[::2], boundaries[1::2], _text_offsets(encoded)
    )


def tokenize_alphanumeric(texts: pa.Array) -> TokenizedTexts:
    """Tokenize into lowercased sequences of Unicode letters and digits. Offsets are in code points."""
    code_units, text_offsets = casefold_characters(texts, "LMN")
    is_word_char = code_units != 0
    is_boundary = is_word_char[1:] != is_word_char[:-1]
    if code_units.max() >= _CJK_CODE_POINTS.start:
        is_cjk = (code_units >= _CJK_CODE_POINTS.start) & (
            code_units < _CJK_CODE_POINTS.stop
        )
        is_boundary |= is_cjk[1:] | is_cjk[:-1]
    starts = np.flatnonzero(is_boundary & is_word_char[1:]) + 1
    ends = np.flatnonzero(is_boundary & is_word_char[:-1]) + 1
    return _hash_words(code_units, starts, ends, text_offsets)


def casefold_characters(
    texts: pa.Array, categories: str
) -> tuple[np.ndarray, np.ndarray]:
    """Return one lowercased 16-bit code unit per code point, and the start offset of each text.

    Characters outside the major Unicode ``categories`` map to 0, as does the separator before and after each text.
    """
    decoded = texts.to_pylist()
    code_points = np.frombuffer(
        " ".join(["", *decoded, " " * 8]).encode("utf-32-le"), np.uint32
    )
    return _build_casefold_table(categories, int(code_points.max()).bit_length()).take(
        code_points
    ), _text_offsets(decoded)


def hash_word_ngrams(
    words: TokenizedTexts, ngram_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all word n-grams in order, and their bounds per text.

    A text with at least one but fewer than ``ngram_size`` words produces a single n-gram of all its words.
    """
    word_counts = np.diff(words.bounds)
    padded_starts = words.bounds[:-1] + np.arange(len(word_counts)) * ngram_size
    padded = np.zeros(
        len(words.hashes) + (len(word_counts) + 1) * ngram_size, np.uint64
    )
    padded[ranges(padded_starts, word_counts)] = words.hashes
    ngram_hashes = padded[:-ngram_size].copy()
    for shift in range(1, ngram_size):
        ngram_hashes *= _HASH_MULTIPLIER
        ngram_hashes += padded[shift : shift - ngram_size]
    ngram_counts = np.maximum(word_counts - ngram_size + 1, np.minimum(word_counts, 1))
    return mix64(ngram_hashes[ranges(padded_starts, ngram_counts)]), lengths_to_offsets(
        ngram_counts
    )


def _text_offsets(texts: list) -> np.ndarray:
    return lengths_to_offsets([len(text) + 1 for text in texts]) + 1


@cache
def _build_casefold_table(categories: str, bits: int) -> np.ndarray:
    table = np.zeros(min(1 << bits, sys.maxunicode + 1), np.uint16)
    for code_point in range(len(table)):
        if unicodedata.category(chr(code_point))[0] in categories:
            lower = ord(chr(code_point).lower()[0])
            # Map code points above 16 bits into the surrogate range (collisions are possible); valid text never uses it.
            table[code_point] = lower if lower <= 0xFFFF else 0xD800 + lower % 0x800
    return table


def _hash_words(
    code_units: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    text_offsets: np.ndarray,
) -> TokenizedTexts:
    """Hash each word in full, in 8-byte chunks. ``code_units`` must end with 8 bytes of padding."""
    uint64_view = np.ndarray((code_units.nbytes - 7,), "<u8", code_units, strides=(1,))
    byte_offsets = starts * code_units.itemsize
    byte_lengths = (ends - starts) * code_units.itemsize
    hashes = mix64(
        uint64_view[byte_offsets] & _LOW_BYTE_MASKS[np.minimum(byte_lengths, 8)]
    ) + byte_lengths.view(np.uint64)

    long_word_indices = np.flatnonzero(byte_lengths > 8)
    tail_chunk_counts = (byte_lengths[long_word_indices] - 1) // 8
    word_indices = np.repeat(long_word_indices, tail_chunk_counts)
    chunk_offsets = ranges(1, tail_chunk_counts) * 8
    tail_chunks = (
        uint64_view[byte_offsets[word_indices] + chunk_offsets]
        & _LOW_BYTE_MASKS[np.minimum(byte_lengths[word_indices] - chunk_offsets, 8)]
    )
    hashes[long_word_indices] += np.add.reduceat(
        mix64(mix64(tail_chunks) + chunk_offsets.view(np.uint64) * _HASH_MULTIPLIER),
        lengths_to_offsets(tail_chunk_counts)[:-1],
    )
    return TokenizedTexts(
        mix64(hashes), np.searchsorted(starts, text_offsets), starts, ends, text_offsets
    )
