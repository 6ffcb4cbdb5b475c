import re
from collections import Counter

import numpy as np
import pytest

from paytally.llm.quality_rules import (
    QualityThresholds,
    apply_quality_rules,
    fit_ngram_model,
)
from paytally.llm.queries import quality_verdicts
from paytally.llm.tables import read_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents_df,
    make_labels_df,
    generate_text,
    read_document_texts,
)

COUNT_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]
WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def plain_counts(text):
    words = WORD_PATTERN.findall(text or "")
    lines = [line for line in (text or "").split("\n") if WORD_PATTERN.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    n_repeat_words = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    base_failed = len(words) < 50 or 2 * n_repeat_words > len(words)
    return [
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    ]


def test_counts_and_base_rule_boundaries_with_untrained_model(spark):
    half_repeated = (
        f"{generate_text(25, 1)} {generate_text(50, 2)} {generate_text(25, 1)}"
    )
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(49, 1),
        generate_text(50, 1),
        half_repeated,
        f"{half_repeated} {generate_text(3, 1)}",
        "a a a a <#>",
    ]
    model = fit_ngram_model(
        make_documents_df(spark, []), make_labels_df(spark, quality=[])
    )
    rows = collect_sorted_by_id(
        apply_quality_rules(
            make_documents_df(spark, texts, kept="clash", n_words="clash"), model
        )
    )
    assert [[row[name] for name in COUNT_COLUMNS] for row in rows] == list(
        map(plain_counts, texts)
    )
    assert all(row.kept != row.base_failed and row.probability == 0.5 for row in rows)
    assert [row.kept for row in rows[-5:-1]] == [False, True, True, False]
    assert apply_quality_rules(make_documents_df(spark, []), model).collect() == []


def test_predictions_match_held_out_labels(spark, large_root):
    docs_df = read_table(spark, large_root, "documents")
    labels_df = read_table(spark, large_root, "labels")
    predictions_df = apply_quality_rules(
        docs_df, fit_ngram_model(docs_df, labels_df.where("doc_id % 3 > 0"))
    )
    held_out_df = (
        predictions_df.join(labels_df.where("doc_id % 3 = 0"), "doc_id")
        .where("NOT base_failed")
        .select("quality", "kept")
    )
    confusion_matrix = Counter(map(tuple, held_out_df.collect()))
    assert confusion_matrix[1, False] <= 0.005 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] <= 0.03 * confusion_matrix[0, False]


def test_probabilities_are_calibrated_on_noisy_labels(spark):
    rng = np.random.default_rng(0)
    true_probs = np.repeat([0.9, 0.3], [1500, 500])
    texts = [
        generate_text(60, i) + " $$$ BUY NOW" * 10 * int(prob < 0.5)
        for i, prob in enumerate(true_probs)
    ]
    docs_df = make_documents_df(spark, texts)
    labels_df = make_labels_df(
        spark, quality=(rng.random(len(texts)) < true_probs).astype(int)
    ).where("doc_id % 2 = 0")
    rows = collect_sorted_by_id(
        apply_quality_rules(
            docs_df,
            fit_ngram_model(docs_df, labels_df),
            QualityThresholds(min_probability=0.6),
        )
    )[1::2]
    assert np.mean([row.probability for row in rows[:750]]) == pytest.approx(
        0.9, abs=0.06
    )
    assert np.mean([row.probability for row in rows[750:]]) == pytest.approx(
        0.3, abs=0.12
    )
    assert all(row.kept == (row.probability >= 0.6) for row in rows)


def test_query_matches_reference_counts_on_stored_documents(spark, tiny_root):
    rows = collect_sorted_by_id(quality_verdicts(spark, tiny_root))
    assert [[row[name] for name in COUNT_COLUMNS] for row in rows] == list(
        map(plain_counts, read_document_texts(tiny_root))
    )
    assert not any(row.kept and row.base_failed for row in rows)
