import numpy as np
import pytest

from paytally.llm.training import SampleLimits, sample_labelled_documents
from tests.llm.corpus import make_documents_df, make_labels_df, generate_text


def test_sample_respects_limits_and_weights_restore_class_proportions(spark):
    docs_df = make_documents_df(spark, [generate_text(20, seed) for seed in range(500)])
    labels_df = make_labels_df(spark, quality=[0] * 50 + [1] * 450)
    row_limited_sample = sample_labelled_documents(
        docs_df, labels_df, "quality", 2, SampleLimits(rows=60)
    )
    assert np.bincount(row_limited_sample.labels).tolist() == [30, 30]
    assert np.average(
        row_limited_sample.labels, weights=row_limited_sample.weights
    ) == pytest.approx(0.9)
    byte_limited_sample = sample_labelled_documents(
        docs_df, labels_df, "quality", 2, SampleLimits(text_bytes=4000)
    )
    assert 3500 < sum(map(len, byte_limited_sample.texts.to_pylist())) <= 4000


def test_sample_handles_duplicate_null_and_orphaned_labels(spark):
    docs_df = make_documents_df(
        spark, ["b", "a", None, "unlabelled", "no id"], ids=[1, 1, 2, 3, None]
    )
    label_rows = [(1, 0), (1, 1), (1, 1), (2, 0), (3, None), (4, 1), (None, 1)]
    sample = sample_labelled_documents(
        docs_df,
        spark.createDataFrame(label_rows, "doc_id long, quality int"),
        "quality",
        2,
        SampleLimits(),
    )
    assert sorted(zip(sample.texts.to_pylist(), sample.labels)) == [("", 0), ("a", 1)]
