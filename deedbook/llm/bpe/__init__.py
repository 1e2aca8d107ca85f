"""Byte-level BPE with a finite-state transducer for encoding and a streaming decoder."""

from deedbook.llm.bpe.tokens import (
    Vocabulary,
    audit_round_trip,
    decode_documents,
    encode_documents,
)

__all__ = ["Vocabulary", "audit_round_trip", "decode_documents", "encode_documents"]
