"""Test token IDs, offsets and decoded text against SentencePiece, including models that normalise their input."""

import os
import random
from pathlib import Path

import pytest
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    has_passthrough_columns,
    generate_text,
    with_passthrough_columns,
)
from tickloom.llm.pieces import DEFAULT_MODEL, PieceTokenizer

# Ligatures, full-width and decomposed letters, control characters removed by normalisation, and whitespace variants.
EDGE_CASE_FRAGMENTS = [
    *"ﬁ①Ａé㍿¨ａb A.▁  \n\t\x01\x00 ​　﻿😀ｶﾞ",
    "é",
    "각",
    "<ＸＹ>",
    "the",
]


def encode_protobuf_field(field_number: int, payload: bytes) -> bytes:
    """Encode ``payload`` as a length-delimited protobuf field."""
    size = len(payload)
    encoded = bytearray([field_number << 3 | 2])
    while size >= 0x80:
        encoded.append(size & 0x7F | 0x80)
        size >>= 7
    return bytes([*encoded, size]) + payload


def make_normaliser_spec(rule_name: str, **options: bool) -> bytes:
    normaliser = SentencePieceNormalizer(
        rule_name=rule_name, escape_whitespaces=True, **options
    )
    return encode_protobuf_field(3, normaliser.serialized_normalizer_spec())


@pytest.fixture(scope="module")
def model() -> bytes:
    return Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL).read_bytes()


@pytest.mark.parametrize(
    "override",
    [
        pytest.param(lambda: b"", id="as it is"),
        pytest.param(
            lambda: make_normaliser_spec(
                "nmt_nfkc", add_dummy_prefix=True, remove_extra_whitespaces=True
            ),
            id="squeezing",
        ),
        pytest.param(
            lambda: make_normaliser_spec(
                "nfkc_cf", add_dummy_prefix=False, remove_extra_whitespaces=False
            ),
            id="folding",
        ),
        pytest.param(
            lambda: make_normaliser_spec(
                "nmt_nfkc", add_dummy_prefix=True, remove_extra_whitespaces=True
            )
            + encode_protobuf_field(2, b"\xc0\x01\x01")
            + encode_protobuf_field(
                1, encode_protobuf_field(1, "<ＸＹ>".encode()) + b"\x18\x04"
            ),
            id="space last and a user-defined piece",
        ),
    ],
)
def test_ids_offsets_and_decoded_text_match_sentencepiece(spark, model, override):
    rng = random.Random(5)
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(1, 300, 20),
        *(
            "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=size % 25))
            for size in range(1500)
        ),
    ]
    model_proto = model + override()
    reference = SentencePieceProcessor(model_proto=model_proto)
    tokenizer = PieceTokenizer(model_proto)
    for row in tokenizer.decode(
        tokenizer.encode(make_documents_df(spark, texts))
    ).collect():
        expected = reference.encode(
            (row.text or "").encode(), return_type="offset_mapping"
        )
        assert (row.ids, list(zip(row.starts, row.ends))) == (
            expected["ids"],
            expected["offsets"],
        ), row.text
        assert row.decoded == reference.decode(row.ids)


def test_very_long_text_round_trips_with_contiguous_offsets(spark, model):
    text = generate_text(1, 100_000, 15)
    tokenizer = PieceTokenizer(model)
    row = tokenizer.decode(tokenizer.encode(make_documents_df(spark, [text]))).first()
    assert row.decoded == text
    assert [*row.starts, len(text.encode())] == [0, *row.ends]


def test_decode_handles_null_invalid_and_control_ids(spark, model):
    id_lists = [None, [], [None], [-5], [10**6], [1, 2]]
    rows = (
        PieceTokenizer(model)
        .decode(spark.createDataFrame([(ids,) for ids in id_lists], "ids array<int>"))
        .collect()
    )
    unknown_token = SentencePieceProcessor(model_proto=model).decode([0])
    assert [row.decoded for row in rows] == [
        "",
        "",
        unknown_token,
        unknown_token,
        unknown_token,
        "",
    ]


def test_handles_edge_case_rows_and_passthrough_columns(spark):
    tokenizer = PieceTokenizer.load()
    docs_df = with_passthrough_columns(
        make_documents_df(spark, ["a b"] * 3, [None, 7, 7]), "result", "ids", "decoded"
    )
    rows = tokenizer.decode(tokenizer.encode(docs_df)).collect()
    assert [(row.doc_id, row.decoded) for row in rows] == [
        (None, "a b"),
        (7, "a b"),
        (7, "a b"),
    ]
    assert has_passthrough_columns(rows, "result")
    assert tokenizer.decode(tokenizer.encode(make_documents_df(spark, []))).count() == 0
