import hashlib
import sys
import unicodedata

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from paytally.llm.byte_bpe import Codec, decode_tokens, encode_texts, serialise_model
from paytally.llm.queries import RANK_FILE, bpe_round_trip
from paytally.llm.vocabularies import SPLIT_PATTERN, read_ranks, get_vocabulary_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents_df,
    read_document_texts,
)

RANKS = read_ranks(get_vocabulary_path(RANK_FILE))
MODEL = serialise_model(RANKS)
ENCODER = Codec(MODEL).encoder()
BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}


def make_reference_encoder(ranks):
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


expected_ids = make_reference_encoder(RANKS)


def test_edge_case_texts_match_tiktoken_and_round_trip(spark):
    docs_df = make_documents_df(
        spark, EDGE_CASE_TEXTS, token_ids="clash", decoded="clash", other="stays"
    )
    for row, text in zip(
        collect_sorted_by_id(decode_tokens(encode_texts(docs_df, MODEL), MODEL)),
        EDGE_CASE_TEXTS,
        strict=True,
    ):
        assert row.token_ids == expected_ids(text or "")
        assert (row.decoded, row.text, row.other) == (
            (text or "").encode(),
            text,
            "stays",
        )


@settings(max_examples=400, deadline=None, database=None)
@given(
    st.lists(
        st.text(" \n\t'sl1é.  　 あ©\x1c\x85", max_size=12) | st.text(), min_size=1
    )
)
def test_splitting_on_spaces_preserves_tokenization(texts):
    assert ENCODER.encode(pa.array(texts)).to_pylist() == list(map(expected_ids, texts))


def test_unicode_3_2_characters_match_tiktoken():
    assigned_chars = [
        chr(code_point)
        for code_point in range(sys.maxunicode)
        if unicodedata.ucd_3_2_0.category(chr(code_point))[0] != "C"
    ]
    texts = [f"{character}'s {character}the" for character in assigned_chars]
    assert ENCODER.encode(pa.array(texts)).to_pylist() == list(map(expected_ids, texts))


def test_handles_merge_ties_rank_gaps_and_unreachable_tokens():
    ranks = BYTE_RANKS | {b"aa": 300, b"ab": 301, b"xyz": 305, b"aab": 310}
    texts = ["aaa", "aaab", "aab", "xyz", "xyzxyz"]
    encoded = Codec(serialise_model(ranks)).encoder().encode(pa.array(texts))
    assert encoded.to_pylist() == list(map(make_reference_encoder(ranks), texts))


def test_rejects_vocabulary_with_missing_bytes():
    with pytest.raises(ValueError, match="256 bytes"):
        serialise_model({b"a": 0})


def test_null_and_unknown_ids_decode_to_replacement_character(spark):
    tokens_df = spark.createDataFrame(
        [(0, None), (1, [RANKS[b"a"], None, -1, 10**6])],
        "doc_id long, token_ids array<int>",
    )
    assert [
        row.decoded.decode()
        for row in collect_sorted_by_id(decode_tokens(tokens_df, MODEL))
    ] == ["", "a���"]


def test_replaces_invalid_utf8_bytes(spark):
    docs_df = spark.sql("SELECT CAST(X'61FF' AS STRING) AS text")
    assert encode_texts(docs_df, MODEL).select("token_ids").first()[0] == expected_ids(
        "a�"
    )


def test_handles_empty_input(spark):
    assert (
        decode_tokens(
            encode_texts(make_documents_df(spark, []), MODEL), MODEL
        ).collect()
        == []
    )


def test_query_hashes_token_ids_and_decoded_bytes(spark, tiny_root):
    for row, text in zip(
        collect_sorted_by_id(bpe_round_trip(spark, tiny_root)),
        read_document_texts(tiny_root),
        strict=True,
    ):
        ids = expected_ids(text)
        assert row.n_tokens == len(ids)
        assert (
            row.ids_sha256
            == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        )
        assert row.decoded_sha256 == hashlib.sha256(text.encode()).hexdigest()
