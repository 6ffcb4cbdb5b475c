import pytest
from pyspark.sql import functions as F

from paytally.llm import fingerprints
from paytally.llm.fingerprints import (
    containment,
    estimate_jaccard,
    scaled_sketch,
    sketch_documents,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents_df,
    generate_text,
)
from tests.support.tables import executed_plan


def shingles(text):
    words = (text or "").lower().encode().split()
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, bool(words)))
    }


def compare_sketches(spark, text_a, text_b):
    sketches_df = spark.createDataFrame([(text_a, text_b)], "a string, b string")
    sketches_df = sketches_df.select(
        *(scaled_sketch(F.col(name)).alias(name) for name in "ab")
    )
    a, b = F.col("a"), F.col("b")
    return tuple(
        sketches_df.select(
            containment(a, b), containment(b, a), estimate_jaccard(a, b)
        ).first()
    )


def test_sketch_contains_all_shingle_hashes_below_threshold(spark):
    docs_df = make_documents_df(spark, EDGE_CASE_TEXTS, sketch="clash")
    full_rows, scaled_rows = (
        collect_sorted_by_id(sketch_documents(docs_df, fraction))
        for fraction in (1, 1 / 8)
    )
    for full_row, scaled_row, text in zip(
        full_rows, scaled_rows, EDGE_CASE_TEXTS, strict=True
    ):
        assert len(full_row.sketch) == len(shingles(text))
        assert scaled_row.sketch == sorted(
            value for value in full_row.sketch if value < 2**60
        )
    assert (
        full_rows[4].sketch
        == full_rows[5].sketch
        == full_rows[6].sketch
        != full_rows[3].sketch
    )


def test_containment_detects_passage_in_100x_longer_text(spark):
    passage = generate_text(400, "passage")
    forward_containment, reverse_containment, jaccard = compare_sketches(
        spark,
        passage,
        f"{generate_text(20_000, 1)} {passage} {generate_text(20_000, 2)}",
    )
    assert forward_containment == 1
    assert reverse_containment == jaccard == pytest.approx(0.01, abs=0.005)


def test_estimates_approximate_exact_containment_and_jaccard(spark):
    shared_text = generate_text(4000, "shared")
    estimates = compare_sketches(
        spark,
        f"{shared_text} {generate_text(4000, 1)}",
        f"{shared_text} {generate_text(12_000, 2)}",
    )
    assert estimates == pytest.approx((1 / 2, 1 / 4, 1 / 5), abs=0.04)


def test_empty_sketches_match_only_each_other(spark):
    assert compare_sketches(spark, None, "") == (1, 1, 1)
    assert compare_sketches(spark, None, generate_text(500, 1)) == (0, 0, 0)


def test_merges_sketches(spark):
    text_a = generate_text(2000, 1)
    text_b = generate_text(2000, 2)
    sketches_df = sketch_documents(
        make_documents_df(
            spark, [text_a, text_b, text_b, f"{text_a} {generate_text(2000, 3)}", None]
        )
    )
    merged_df = fingerprints.merge_sketches(sketches_df.where("doc_id < 3"))
    union_sketch = fingerprints.sketch_union(
        scaled_sketch(F.lit(text_a)), scaled_sketch(F.lit(text_b))
    )
    assert (
        sorted(row.hash for row in merged_df.collect())
        == spark.range(1).select(union_sketch).first()[0]
    )
    containment_scores = [
        row.containment
        for row in collect_sorted_by_id(
            fingerprints.compute_containment(sketches_df, merged_df)
        )
    ]
    assert containment_scores == [1, 1, 1, pytest.approx(0.5, abs=0.06), 0]


def test_fingerprint_round_trips_without_python_udfs(spark):
    sketches_df = sketch_documents(make_documents_df(spark, EDGE_CASE_TEXTS))
    mismatched_df = sketches_df.where(
        fingerprints.from_fingerprint(fingerprints.to_fingerprint("sketch"))
        != F.col("sketch")
    )
    assert mismatched_df.collect() == []
    assert "Python" not in executed_plan(sketches_df)


def test_handles_empty_input(spark):
    assert sketch_documents(make_documents_df(spark, [])).collect() == []
