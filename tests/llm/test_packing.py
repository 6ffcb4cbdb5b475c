import random
import zlib
from bisect import bisect_left, insort
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from paytally.llm.packing import assemble_sequences, pack_best_fit
from paytally.llm.pieces import tokenize_and_split
from paytally.llm.queries import TRAINING_RANK_FILE, packed_pieces
from paytally.llm.vocabularies import read_ranks, get_vocabulary_path
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, read_document_texts
from tests.support.tables import assert_rows, settings

RANKS = read_ranks(get_vocabulary_path(TRAINING_RANK_FILE))


def expected_pieces(texts, capacity):
    tokenizer = Tokenizer.from_file(get_vocabulary_path("byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    for doc_id, text in enumerate(texts):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for piece, end in enumerate(reversed(range(len(ids), 0, -capacity))):
            start = max(0, end - capacity)
            yield doc_id, piece, start, end - start, np.array(
                ids[start:end], "<u4"
            ).tobytes()


def best_fit_decreasing(lengths, capacity):
    """Return the number of sequences used by sequential best-fit decreasing bin packing."""
    remaining_capacities = []
    for length in sorted(lengths, reverse=True):
        index = bisect_left(remaining_capacities, length)
        insort(
            remaining_capacities,
            (
                remaining_capacities.pop(index)
                if index < len(remaining_capacities)
                else capacity
            )
            - length,
        )
    return len(remaining_capacities)


def validate_and_count_sequences(rows, capacity):
    """Assert that each sequence is contiguous and within capacity, and return the number of sequences."""
    sequence_lengths = Counter()
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= capacity
    assert sorted(sequence_lengths) == list(range(len(sequence_lengths)))
    return len(sequence_lengths)


def make_lengths_df(spark, lengths, **extra_columns):
    columns = {
        name: pa.array([value] * len(lengths), pa.string())
        for name, value in extra_columns.items()
    }
    return spark.createDataFrame(
        pa.table({"length": pa.array(lengths, pa.int64())} | columns)
    )


@pytest.mark.parametrize(
    "draw_length",
    [
        lambda rng: rng.randint(1, 128),
        lambda rng: min(128, 1 + int(rng.lognormvariate(3, 0.8))),
        lambda rng: 50,
        lambda rng: rng.choice([1, 1, 1, 1, 2, 70]),
    ],
    ids=["uniform", "skewed", "all_equal", "mostly_tiny"],
)
def test_distributed_packing_is_as_efficient_as_sequential_best_fit(spark, draw_length):
    rng = random.Random(0)
    lengths = [draw_length(rng) for _ in range(3000)]
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        rows = pack_best_fit(make_lengths_df(spark, lengths), 128).collect()
    assert Counter(row.length for row in rows) == Counter(lengths)
    assert validate_and_count_sequences(rows, 128) <= 1.005 * best_fit_decreasing(
        lengths, 128
    )


def test_assigns_pieces_to_best_fit_in_decreasing_length_order(spark):
    rows = pack_best_fit(make_lengths_df(spark, [12, 14, 17, 6, 5, 3]), 20).collect()
    sequence_by_length = {row.length: row.sequence_id for row in rows}
    assert [sequence_by_length[length] for length in (6, 5, 3)] == [
        sequence_by_length[length] for length in (14, 12, 17)
    ]


def test_handles_empty_pieces_and_column_name_collisions(spark):
    pieces_df = make_lengths_df(
        spark, [None, 0, 4, 4], offset="clash", item="i", row="r"
    )
    expected = [
        (None, None, "i", "r", None),
        (0, None, "i", "r", None),
        (4, 0, "i", "r", 0),
        (4, 4, "i", "r", 0),
    ]
    assert_rows(pack_best_fit(pieces_df, 8), expected)


def test_rejects_piece_exceeding_sequence_capacity(spark):
    with pytest.raises(ValueError, match="9 tokens"):
        pack_best_fit(make_lengths_df(spark, [9]), 8)


def test_handles_empty_input(spark):
    assert (
        pack_best_fit(
            tokenize_and_split(make_documents_df(spark, []), RANKS, 8, 2), 8
        ).collect()
        == []
    )


def test_split_pack_and_assemble_preserve_tokens_of_edge_case_texts(spark):
    texts = [*EDGE_CASE_TEXTS, " a" * 255, " a" * 256]
    packed_df = pack_best_fit(
        tokenize_and_split(
            make_documents_df(spark, texts, length="clash"), RANKS, 256, 2
        ),
        256,
    )
    assert_rows(packed_df.drop("sequence_id", "offset"), expected_pieces(texts, 256))
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    rows = packed_df.collect()
    assert len(sequences) == validate_and_count_sequences(rows, 256)
    assert all(
        sequences[row.sequence_id][4 * row.offset :].startswith(row.ids) for row in rows
    )


def test_tokenizes_very_long_whitespace_runs(spark):
    texts = ["a" + "\n" * 1_100_001 + " b" + "\n" * 60_001]
    assert_rows(
        tokenize_and_split(make_documents_df(spark, texts), RANKS, 1024, 2),
        expected_pieces(texts, 1024),
    )


def test_query_matches_reference_on_stored_documents(spark, shop_root):
    packed_df = packed_pieces(spark, shop_root)
    expected = [
        (*piece, zlib.crc32(ids))
        for *piece, ids in expected_pieces(read_document_texts(shop_root), 1024)
    ]
    assert_rows(packed_df.drop("sequence_id", "offset"), expected)
    assert validate_and_count_sequences(
        packed_df.collect(), 1024
    ) <= 1.002 * best_fit_decreasing([row[3] for row in expected], 1024)
