import random
from collections import Counter

import numpy as np
import pytest

from paytally.llm.queries import toxicity_severity
from paytally.llm.tables import read_table
from paytally.llm.toxicity import fit_severity_model, grade_toxicity, ordinal_loss
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents_df,
    make_labels_df,
    generate_text,
)

# Placeholder insults indexed by severity grade, from non-toxic to most severe.
INSULTS = [[""], ["dolt", "ninny"], ["blaggard", "knave"], ["ogre", "wretch"]]


def generate_toxic_text(grade, seed):
    return f"{generate_text(40, seed)} {random.Random(seed).choice(INSULTS[grade])}"


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    latent = rng.normal(0, 3, 20)
    thresholds = np.array([-1, 0.5, 2])
    grades = np.arange(20) % 4
    weights = rng.random(20)
    _, latent_grad, threshold_grad = ordinal_loss(latent, thresholds, grades, weights)
    latent_delta = rng.normal(0, 1e-6, 20)
    threshold_delta = rng.normal(0, 1e-6, 3)
    loss_plus, loss_minus = (
        ordinal_loss(
            latent + sign * latent_delta,
            thresholds + sign * threshold_delta,
            grades,
            weights,
        )[0]
        for sign in (1, -1)
    )
    assert (loss_plus - loss_minus) / 2 == pytest.approx(
        latent_grad @ latent_delta + threshold_grad @ threshold_delta, rel=1e-5
    )


def test_ordinal_model_predicts_four_severity_grades(spark):
    grades = [0, 0, 0, 1, 2, 3] * 100
    docs_df = make_documents_df(
        spark, [generate_toxic_text(grade, i) for i, grade in enumerate(grades)]
    )
    model = fit_severity_model(
        docs_df, make_labels_df(spark, harm=grades), "harm", grades=4
    )
    assert (np.diff(model.thresholds) > 0).all()

    unseen_texts = [
        generate_toxic_text(grade, f"new {grade}") for grade in range(4)
    ] + [f"{generate_text(100_000, 1)} «WRETCH!»"]
    rows = collect_sorted_by_id(
        grade_toxicity(make_documents_df(spark, unseen_texts), model)
    )
    assert [(row.grade, row.toxic) for row in rows] == [
        (0, False),
        (1, True),
        (2, True),
        (3, True),
        (3, True),
    ]
    assert [row.severity for row in rows] == pytest.approx([0, 1, 2, 3, 3], abs=0.15)

    rows = collect_sorted_by_id(
        grade_toxicity(
            make_documents_df(spark, EDGE_CASE_TEXTS, toxic="clash", severity="clash"),
            model,
        )
    )
    assert [row.toxic for row in rows] == [False] * len(EDGE_CASE_TEXTS)
    assert grade_toxicity(make_documents_df(spark, []), model).collect() == []


@pytest.mark.parametrize("labels", [[], [0, None]])
def test_predicts_non_toxic_when_trained_without_toxic_examples(spark, labels):
    docs_df = make_documents_df(spark, ["some text", None])
    rows = grade_toxicity(
        docs_df, fit_severity_model(docs_df, make_labels_df(spark, toxic=labels))
    ).collect()
    assert [(row.severity, row.toxic) for row in rows] == [(0, False)] * 2


def test_predictions_match_held_out_labels(spark, large_root):
    docs_df = read_table(spark, large_root, "documents")
    labels_df = read_table(spark, large_root, "labels")
    predictions_df = grade_toxicity(
        docs_df, fit_severity_model(docs_df, labels_df.where("doc_id % 5 > 0"))
    )
    held_out_df = labels_df.where("doc_id % 5 = 0").selectExpr(
        "doc_id", "toxic AS label"
    )
    confusion_matrix = Counter(
        map(
            tuple,
            predictions_df.join(held_out_df, "doc_id")
            .select("label", "toxic")
            .collect(),
        )
    )
    assert confusion_matrix[0, True] <= 0.01 * confusion_matrix[0, False]
    assert confusion_matrix[1, False] <= 0.15 * confusion_matrix[1, True]


def test_query_grades_every_document(spark, tiny_root):
    rows = collect_sorted_by_id(toxicity_severity(spark, tiny_root))
    assert [row.doc_id for row in rows] == list(range(200))
    assert 0 < sum(row.toxic for row in rows) < 60
