"""Encoding and decoding match the sentencepiece library."""

from hashlib import sha256
from random import Random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from tailgauge.llm import pieces
from tailgauge.llm.queries import PIECE_MODEL, piece_round_trip, tokenizer_file
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    make_documents,
    generate_text,
    read_texts,
    with_conflicting_columns,
)
from tests.support import collect_tuples

FRAGMENTS = [
    " ",
    " " * 7,
    "▁",
    "\n",
    "\r",
    "the",
    "ing",
    "a",
    "=",
    "--",
    "語",
    "😀",
    "\u00a0",
]
TEXTS = st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=5)).map("".join)


@pytest.fixture(scope="module")
def path():
    return tokenizer_file(PIECE_MODEL)


@pytest.fixture(scope="module")
def library(path):
    return SentencePieceProcessor(model_file=path)


@pytest.fixture(scope="module")
def model(path):
    return pieces.PieceModel(path)


@pytest.fixture(scope="module")
def encoder(model):
    return pieces.Encoder(model)


@settings(max_examples=500, deadline=None, database=None)
@given(st.lists(TEXTS, min_size=1))
def test_encode_matches_sentencepiece_for_arbitrary_texts(encoder, library, texts):
    assert encoder(pa.array(texts)).to_pylist() == [
        library.encode(text) for text in texts
    ]


def test_encode_matches_sentencepiece_for_ties_and_random_piece_sequences(
    encoder, model, library
):
    rng = Random(1)
    texts = [
        char * length + suffix
        for char in " =a."
        for length in range(70)
        for suffix in ("", "the")
    ]
    texts += ["".join(rng.choices(model.pieces, k=8)) for _ in range(3000)]

    assert encoder(pa.array(texts)).to_pylist() == library.encode(texts, num_threads=1)


@settings(max_examples=500, deadline=None, database=None)
@given(
    st.lists(st.lists(st.integers(0, 3) | st.integers(0, 280) | st.integers(0, 31_999)))
)
def test_decode_matches_sentencepiece_for_arbitrary_ids(model, library, rows):
    decoded = model.decode(pa.array(rows, pa.list_(pa.int32())))

    assert decoded.to_pylist() == [library.decode(ids) for ids in rows]


def test_round_trip_handles_edge_cases_and_long_texts(spark, path, library):
    rng = Random(2)
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(rng, 100_000),
        generate_text(rng, 20_000).replace(" ", ""),
    ]
    expected = [
        library.encode(text or "", add_bos=True, add_eos=True) for text in texts
    ]

    encoded = pieces.encode(make_documents(spark, texts), path, begin=True, end=True)

    assert collect_tuples(pieces.decode(encoded, path), "token_ids", "decoded") == [
        (ids, library.decode(ids)) for ids in expected
    ]


def test_decode_handles_null_and_out_of_range_ids(spark, path, library):
    df = spark.createDataFrame([(None,), ([None, -1, 32_000],)], "token_ids array<int>")

    assert collect_tuples(pieces.decode(df, path), "decoded") == [
        ("",),
        (library.decode([0] * 3),),
    ]


def test_corpus_round_trip_matches_sentencepiece(spark, small_tables, library):
    def checksum(text: str) -> str:
        return sha256(text.encode()).hexdigest()

    encodings = library.encode(read_texts(small_tables), add_eos=True, num_threads=1)

    assert collect_tuples(
        piece_round_trip(spark, small_tables).orderBy("doc_id").drop("doc_id")
    ) == [
        (len(ids), checksum(" ".join(map(str, ids))), checksum(library.decode(ids)))
        for ids in encodings
    ]


def test_round_trip_preserves_rows_and_other_columns(spark, path):
    rows = [(1, "a"), (1, "a"), (None, None)]
    docs = with_conflicting_columns(documents(spark, rows), "token_ids", "Decoded")

    result = pieces.round_trip(docs, path)

    assert collect_tuples(result, "decoded", "`a.b`") == [
        ("a", "extra"),
        ("a", "extra"),
        ("", "extra"),
    ]
    assert pieces.round_trip(docs.limit(0), path).isEmpty()
