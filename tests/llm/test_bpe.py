"""Test the BPE transducer against tiktoken and the streaming decoder against Python's incremental decoder."""

import codecs
import hashlib
import random
from functools import partial

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from deedbook.llm import bpe, queries
from deedbook.llm.bpe import tokens
from deedbook.llm.bpe.tokens import SPLIT_PATTERN, Encoder
from deedbook.llm.bpe.transducer import START_STATE, Transducer
from deedbook.llm.bpe.utf8 import Utf8StreamDecoder
from deedbook.llm.tables import DOCUMENTS
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_column_by_id, documents
from tests.support import get_executed_plan, read_parquet, collect_rows

BYTE_TOKENS = [bytes([byte]) for byte in range(256)]


def get_token_ranks(vocabulary):
    return {token: rank for rank, token in enumerate(vocabulary.tokens) if token}


def make_tiktoken_encoder(ranks, pattern=SPLIT_PATTERN):
    return tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


@pytest.fixture(scope="module")
def vocabulary():
    return bpe.Vocabulary.read()


def test_sample_digests_match_tiktoken(spark, data_dir, vocabulary):
    reference_encode = make_tiktoken_encoder(get_token_ranks(vocabulary))
    expected = []
    for row in read_parquet(DOCUMENTS.path(data_dir)):
        token_ids = np.array(reference_encode(row["text"]), "<u4")
        digests = (
            hashlib.sha256(content).hexdigest()
            for content in (token_ids.tobytes(), row["text"].encode())
        )
        expected.append((row["doc_id"], len(token_ids), *digests))

    assert sorted(collect_rows(queries.bpe_round_trip(spark, data_dir))) == sorted(
        expected
    )


def test_edge_case_texts_match_tiktoken_and_round_trip(spark, vocabulary):
    texts = [text or "" for text in EDGE_CASE_TEXTS]

    result_df = bpe.decode_documents(
        bpe.encode_documents(documents(spark, EDGE_CASE_TEXTS), vocabulary), vocabulary
    )

    assert collect_column_by_id(result_df, "token_ids") == list(
        map(make_tiktoken_encoder(get_token_ranks(vocabulary)), texts)
    )
    assert collect_column_by_id(result_df, "decoded") == texts
    assert "Exchange" not in get_executed_plan(result_df)


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
)
def test_random_text_encoding_matches_tiktoken(name):
    vocabulary = bpe.Vocabulary.read(name)
    rng = random.Random(0)
    encoder = Encoder(vocabulary)
    reference_encode = make_tiktoken_encoder(get_token_ranks(vocabulary))
    fragments = [
        *"ab  \n\t\r'=-.0é漢😀\x1c\x85\xa0 ²",
        "'s",
        "'LL",
        "the",
        "tion",
        "<|endoftext|>",
        "=" * 70,
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(3000)]

    assert encoder.encode(pa.array(texts)).to_pylist() == list(
        map(reference_encode, texts)
    )
    assert encoder.encode(pa.array([""])).to_pylist() == [[]]


@pytest.mark.parametrize("most_states", [3, 10_000])
def test_random_ranks_match_tiktoken_despite_state_eviction(monkeypatch, most_states):
    monkeypatch.setattr(
        tokens, "ArcTable", partial(tokens.ArcTable, most_states=most_states)
    )
    rng = random.Random(most_states)
    for _ in range(40):
        merged_tokens = sorted(
            {bytes(rng.choices(b"abc", k=rng.randint(2, 5))) for _ in range(40)}
        )
        vocabulary = bpe.Vocabulary(
            (*BYTE_TOKENS, *rng.sample(merged_tokens, len(merged_tokens))), ".+"
        )
        encoder = Encoder(vocabulary)
        reference_encode = make_tiktoken_encoder(get_token_ranks(vocabulary), ".+")
        for _ in range(3):
            texts = [
                "".join(rng.choices("abc", k=rng.randint(1, 50))) for _ in range(30)
            ]
            assert encoder.encode(pa.array(texts)).to_pylist() == list(
                map(reference_encode, texts)
            )


def test_lookahead_is_bounded(vocabulary):
    transducer = Transducer(get_token_ranks(vocabulary))
    max_lookahead = 2 * max(map(len, vocabulary.tokens))

    for piece in (
        b"a" * 50_000,
        b"-" * 5_000,
        bytes(random.Random(0).choices(b"etaoin", k=20_000)),
    ):
        state, buffered_bytes = START_STATE, 0
        for byte in piece:
            state, emitted = transducer.step(state, byte)
            buffered_bytes += 1 - sum(
                len(vocabulary.tokens[token_id]) for token_id in emitted
            )
            assert buffered_bytes <= max_lookahead


@settings(max_examples=500, deadline=None, database=None)
@given(
    st.lists(
        st.lists(
            st.sampled_from(b"a\x80\x8f\x90\xa0\xbf\xc0\xc3\xe0\xe2\xf0\xf4\xff"),
            max_size=3,
        ).map(bytes)
    )
)
def test_stream_decoder_matches_stdlib_incremental_decoder(chunks):
    decoder = Utf8StreamDecoder()
    reference_decoder = codecs.getincrementaldecoder("utf-8")("replace")

    assert [decoder.feed(chunk) for chunk in chunks] == [
        reference_decoder.decode(chunk) for chunk in chunks
    ]
    assert decoder.close() == reference_decoder.decode(b"", final=True)


def test_multi_token_character_is_buffered_until_last_token(vocabulary):
    token_ids = Encoder(vocabulary).encode(pa.array(["a😀"]))[0].as_py()

    assert list(vocabulary.decode_stream([token_id] for token_id in token_ids)) == [
        "a",
        *[""] * (len(token_ids) - 2),
        "😀",
        "",
    ]


def test_invalid_token_ids_decode_to_replacement_characters(spark, vocabulary):
    encoded_df = spark.sql(
        "SELECT * FROM VALUES (0, NULL), (1, array(64, NULL, -1, 99999, 65)) AS t(doc_id, token_ids)"
    )

    assert collect_column_by_id(
        bpe.decode_documents(encoded_df, vocabulary), "decoded"
    ) == ["", "a���b"]


def test_vocabulary_requires_all_byte_tokens():
    with pytest.raises(ValueError, match="256 bytes"):
        bpe.Vocabulary((b"a", b"b"))
