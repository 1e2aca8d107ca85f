"""BPE encoding and decoding of DataFrames. Neither requires a shuffle; only the vocabulary is broadcast."""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

from deedbook.llm.bpe.arcs import ArcTable
from deedbook.llm.bpe.transducer import Transducer
from deedbook.llm.bpe.utf8 import Utf8StreamDecoder
from deedbook.llm.support.arrays import lengths_to_offsets, ranges
from deedbook.llm.support.columns import sanitize_text
from deedbook.llm.support.tasks import make_arrow_udf

# Pre-tokenizes text into separately encoded pieces: contractions, words, numbers, symbols and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
DEFAULT_FILE = "byte_bpe_50k.tiktoken"
MOST_TOKENS = 1 << 20

_IDS = pa.list_(pa.int32())
_LONGEST_SHORT_PIECE = 32
_PIECES_AT_ONCE = 1 << 14
_IDS_PER_STEP = 1 << 16


@dataclass(frozen=True)
class Vocabulary:
    """Token bytes indexed by rank, which is also the token id. Unused ranks hold empty bytes."""

    tokens: tuple[bytes, ...]
    pattern: str = SPLIT_PATTERN

    def __post_init__(self) -> None:
        if len(self.tokens) > MOST_TOKENS:
            raise ValueError(
                f"A vocabulary goes to every executor and may hold at most {MOST_TOKENS} tokens"
            )
        if len({token for token in self.tokens if len(token) == 1}) < 256:
            raise ValueError(
                "A byte-level vocabulary needs a token for each of the 256 bytes"
            )

    @classmethod
    def read(
        cls,
        name: str = DEFAULT_FILE,
        folder: str | None = None,
        pattern: str = SPLIT_PATTERN,
    ) -> Vocabulary:
        """Load a file with one base64 token and its rank per line from ``folder`` (default: ``$TOKENIZER_DIR``)."""
        fields = Path(folder or os.environ["TOKENIZER_DIR"], name).read_bytes().split()
        by_rank = {
            int(rank): base64.b64decode(token)
            for token, rank in zip(fields[::2], fields[1::2])
        }
        return cls(
            tuple(
                by_rank.get(rank, b"") for rank in range(max(by_rank, default=-1) + 1)
            ),
            pattern,
        )

    def spell(self, ids: np.ndarray) -> bytes:
        """Return the concatenated token bytes for ``ids``, substituting U+FFFD for unknown ids."""
        token_bytes, offsets = self._spellings
        ids = np.where((ids >= 0) & (ids < len(self.tokens)), ids, len(self.tokens))
        return token_bytes[
            ranges(offsets[ids], offsets[ids + 1] - offsets[ids])
        ].tobytes()

    def decode_stream(self, chunks: Iterable[Iterable[int]]) -> Iterator[str]:
        """Yield the characters completed by each chunk of token ids, then flush the decoder."""
        decoder = Utf8StreamDecoder()
        for ids in chunks:
            yield decoder.feed(self.spell(np.asarray(ids, np.int64)))
        yield decoder.close()

    def decode(self, ids: np.ndarray) -> str:
        """Decode one document's token ids to text."""
        return "".join(
            self.decode_stream(
                ids[i : i + _IDS_PER_STEP] for i in range(0, len(ids), _IDS_PER_STEP)
            )
        )

    @cached_property
    def _spellings(self) -> tuple[np.ndarray, np.ndarray]:
        tokens = [
            token or "\N{REPLACEMENT CHARACTER}".encode()
            for token in (*self.tokens, b"")
        ]
        return np.frombuffer(b"".join(tokens), np.uint8), lengths_to_offsets(
            [len(token) for token in tokens]
        )


class Encoder:
    """Encodes batches of texts, deduplicating pieces within each batch."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._split = regex.compile(vocabulary.pattern)
        self._tokens = pa.array(vocabulary.tokens, pa.binary())
        self._transducer = Transducer(
            {token: rank for rank, token in enumerate(vocabulary.tokens) if token}
        )
        self._table = ArcTable(self._transducer)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text."""
        splits = [
            pa.array(self._split.findall(text.as_py(), concurrent=False), pa.string())
            for text in texts
        ]
        pieces = pa.concat_arrays(splits).cast(pa.binary()).dictionary_encode()
        ids = self._encode_pieces(pieces.dictionary).take(pieces.indices)
        return pa.ListArray.from_arrays(
            ids.offsets.take(lengths_to_offsets([len(row) for row in splits])),
            ids.values,
        )

    def _encode_pieces(self, pieces: pa.Array) -> pa.ListArray:
        """Encode each piece. A piece found in the vocabulary maps to that token, even if no merges produce it."""
        token_ids = pc.index_in(pieces, self._tokens).fill_null(-1).to_numpy()
        is_long = pc.binary_length(pieces).to_numpy() > _LONGEST_SHORT_PIECE
        exact, long, short = map(
            np.flatnonzero,
            (token_ids >= 0, (token_ids < 0) & is_long, (token_ids < 0) & ~is_long),
        )
        batches = np.array_split(short, len(short) // _PIECES_AT_ONCE + 1)
        encoded = [
            pa.ListArray.from_arrays(
                np.arange(len(exact) + 1, dtype=np.int32), token_ids[exact]
            ),
            pa.array(map(self._transducer.encode, pieces.take(long).to_pylist()), _IDS),
            *(self._table.encode(pieces.take(batch).to_pylist()) for batch in batches),
        ]
        return pa.concat_arrays(encoded).take(
            np.argsort(np.concatenate([exact, long, short]))
        )


def encode_documents(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add ``token_ids``, the encoding of the full ``text`` without special tokens.

    Null or empty text gives an empty list. Runtime is linear in text length, even for a single very long word.
    Duplicate rows get identical ids, empty input gives empty output, and an existing ``token_ids`` is overwritten.
    """
    broadcast_vocab = docs.sparkSession.sparkContext.broadcast(vocabulary)
    encoder_cache: list[Encoder] = []

    # Each task gets its own copy of this closure, so the cached encoder is freed when the task ends.
    def encode(texts: pa.Array) -> pa.Array:
        if not encoder_cache:
            encoder_cache.append(Encoder(broadcast_vocab.value))
        return encoder_cache[0].encode(texts)

    return docs.withColumn(
        "token_ids", make_arrow_udf(docs.sparkSession, encode, _IDS)(sanitize_text())
    )


def decode_documents(encoded_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode ``token_ids`` into a ``decoded`` column, overwriting any existing column of that name.

    A null list decodes to an empty string. Null ids, unknown ids and invalid UTF-8 decode to U+FFFD.
    """
    broadcast_vocab = encoded_df.sparkSession.sparkContext.broadcast(vocabulary)

    def decode(rows: pa.Array) -> pa.Array:
        return pa.array(
            (broadcast_vocab.value.decode(ids) for ids in _to_id_arrays(rows)),
            pa.string(),
            size=len(rows),
        )

    return encoded_df.withColumn(
        "decoded",
        make_arrow_udf(encoded_df.sparkSession, decode, pa.string())("token_ids"),
    )


def audit_round_trip(encoded_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add a ``round_trip`` struct with the token count and SHA-256 digests of ``token_ids`` and the decoded text.

    Ids are hashed as little-endian unsigned 32-bit integers. An encoding is lossless if ``decoded_sha256``
    matches the digest of the original text.
    """
    broadcast_vocab = encoded_df.sparkSession.sparkContext.broadcast(vocabulary)
    return_type = pa.struct(
        {
            "n_tokens": pa.int64(),
            "ids_sha256": pa.string(),
            "decoded_sha256": pa.string(),
        }
    )

    def compute_digests(ids: np.ndarray) -> tuple[int, str, str]:
        payloads = (
            ids.astype("<u4").tobytes(),
            broadcast_vocab.value.decode(ids).encode(),
        )
        return len(ids), *(hashlib.sha256(payload).hexdigest() for payload in payloads)

    def audit(rows: pa.Array) -> pa.Array:
        return pa.array(
            [compute_digests(ids) for ids in _to_id_arrays(rows)], return_type
        )

    return encoded_df.withColumn(
        "round_trip",
        make_arrow_udf(encoded_df.sparkSession, audit, return_type)("token_ids"),
    )


def _to_id_arrays(rows: pa.Array) -> list[np.ndarray]:
    lengths = rows.value_lengths().fill_null(0).to_numpy()
    return np.split(rows.flatten().fill_null(-1).to_numpy(), np.cumsum(lengths))[:-1]
