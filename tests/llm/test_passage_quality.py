import zlib

import numpy as np
import pyarrow as pa
import pytest

from paytally.llm import passage_quality
from paytally.llm.passage_quality import (
    PASSAGE_WORDS,
    AttentionPass,
    fit_attention_model,
    score_passages,
)
from paytally.llm.queries import attention_quality
from paytally.llm.tables import read_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents_df,
    make_labels_df,
    generate_text,
    read_table_rows,
)


def generate_corrupted_text(seed, num_passages, corrupt_index):
    """Generate text and corrupt the passage at ``corrupt_index``. Pass ``None`` for clean text."""
    words = generate_text(num_passages * PASSAGE_WORDS, seed).split()
    return " ".join(
        f"{word}$$$" if i // PASSAGE_WORDS == corrupt_index else word
        for i, word in enumerate(words)
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    labels = np.array([0, 1, 1])
    bags = passage_quality.build_passage_bags(
        pa.array(
            [generate_corrupted_text(0, 3, 1), generate_corrupted_text(1, 2, None), ""]
        )
    )
    initial_weights = passage_quality.initial_weights(bags.features.shape[1], rng)
    weights = {
        name: rng.normal(0, 0.3, value.shape) for name, value in initial_weights.items()
    }

    def compute_loss(name, delta):
        scores = AttentionPass(weights | {name: weights[name] + delta}, bags).scores
        return -np.mean(np.log(np.where(labels == 1, scores, 1 - scores)))

    for name, gradient in AttentionPass(weights, bags).gradients(labels).items():
        delta = rng.normal(0, 1e-6, gradient.shape)
        assert (
            compute_loss(name, delta) - compute_loss(name, -delta)
        ) / 2 == pytest.approx(np.sum(gradient * delta), rel=1e-4)


def test_attention_locates_corrupted_passage_using_only_document_labels(spark):
    train_df = make_documents_df(
        spark,
        [generate_corrupted_text(i, 12, i % 12 if i % 2 else None) for i in range(200)],
    )
    model = fit_attention_model(train_df, make_labels_df(spark, quality=[1, 0] * 100))
    held_out_df = make_documents_df(
        spark,
        [generate_corrupted_text("a", 30, 29), generate_corrupted_text("b", 30, None)],
    )
    corrupted_row, clean_row = collect_sorted_by_id(score_passages(held_out_df, model))
    assert corrupted_row.score < 0.3 and clean_row.score > 0.9
    assert (
        np.argmax(corrupted_row.attention) == 29 and corrupted_row.attention[29] > 0.3
    )

    rows = collect_sorted_by_id(
        score_passages(make_documents_df(spark, EDGE_CASE_TEXTS, score="clash"), model)
    )
    assert all(
        0 <= row.score <= 1 and sum(row.attention) == pytest.approx(1) for row in rows
    )
    assert rows[0].score == rows[1].score and rows[4].score == rows[5].score
    assert len(rows[-1].attention) == 120_000 // PASSAGE_WORDS
    assert score_passages(make_documents_df(spark, []), model).collect() == []


def test_scores_default_to_half_without_valid_labels(spark):
    docs_df = make_documents_df(spark, ["some text", None])
    model = fit_attention_model(docs_df, make_labels_df(spark, quality=[None, 7]))
    assert [row.score for row in score_passages(docs_df, model).collect()] == [0.5, 0.5]


def test_query_is_accurate_on_held_out_documents_without_label_leakage(
    spark, shop_root, tmp_path
):
    rows = collect_sorted_by_id(attention_quality(spark, shop_root))
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2) for row in rows
    )
    held_out_labels = [
        label
        for label in read_table_rows(shop_root, "labels")
        if rows[label["doc_id"]].held_out
    ]
    assert (
        np.mean(
            [
                rows[label["doc_id"]].predicted == label["quality"]
                for label in held_out_labels
            ]
        )
        >= 0.97
    )

    flipped_label_expr = (
        "if(crc32(string(doc_id)) % 4 = 2, 1 - quality, quality) AS quality"
    )
    read_table(spark, shop_root, "labels").selectExpr(
        "doc_id", flipped_label_expr
    ).write.parquet(f"{tmp_path}/labels.parquet")
    read_table(spark, shop_root, "documents").repartition(5).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert collect_sorted_by_id(attention_quality(spark, str(tmp_path))) == rows
