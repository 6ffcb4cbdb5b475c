import random
from fractions import Fraction

import numpy as np
import pytest

from paytally.llm.jaccard_blocks import sparse_product
from paytally.llm.jaccard_join import drop_near_duplicates, jaccard_classes
from paytally.llm.queries import jaccard_components
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    VOCABULARY,
    make_documents_df,
    generate_text,
    read_document_texts,
)
from tests.support.tables import assert_rows


def brute_force_pairs(texts, width, threshold):
    """Compute the expected rows with an all-pairs Jaccard comparison."""
    tokenized_texts = [(text or "").encode().lower().split() for text in texts]
    shingle_sets = [
        {
            tuple(words[offset : offset + width])
            for offset in range(max(len(words) - width + 1, bool(words)))
        }
        for words in tokenized_texts
    ]
    neighbors = [set() for _ in texts]
    for i, left in enumerate(shingle_sets):
        for j, right in enumerate(shingle_sets[:i]):
            overlap = len(left & right)
            if overlap and overlap >= Fraction(str(threshold)) * (
                len(left) + len(right) - overlap
            ):
                neighbors[i].add(j)
                neighbors[j].add(i)
    components = {}
    for start in range(len(texts)):
        queue = [start]
        for node in queue:
            if node not in components:
                components[node] = start
                queue += neighbors[node]
    return [
        (i, len(shingle_sets[i]), components[i], len(neighbors[i]))
        for i in range(len(texts))
    ]


def generate_similar_texts(seed):
    """Generate near-duplicates, edit chains, exact duplicates, and texts that share a long passage or a short footer."""
    rng, texts = random.Random(seed), []
    for cluster_id, size in enumerate([2, 2, 3, 5, 8, 30, 90]):
        versions = [
            generate_text(rng.choice([12, 60, 200]), f"{seed} {cluster_id}").split()
        ]
        for _ in range(size - 1):
            words = list(rng.choice([versions[0], versions[-1]]))
            offset = rng.randrange(len(words))
            words[offset : offset + rng.randint(0, 2)] = rng.choices(
                VOCABULARY[:3], k=rng.randint(0, 2)
            )
            versions.append(words)
        texts += map(" ".join, versions)
    texts += [
        f"{generate_text(100, 'passage')} {generate_text(suffix_length, suffix_length)}"
        for suffix_length in range(30)
    ]
    texts += [
        f"{generate_text(40, i + 100)} {generate_text(8, 'footer')}" for i in range(30)
    ]
    texts += [" ".join(rng.choices("ab", k=rng.randint(1, 40))) for _ in range(40)]
    return rng.sample(texts, len(texts))


@pytest.mark.parametrize(
    "width, threshold, band_rows", [(4, 0.85, 800), (5, 0.8, 7), (2, 0.5, 20)]
)
def test_components_and_link_counts_match_brute_force(
    spark, as_if_large, width, threshold, band_rows
):
    texts = (
        generate_similar_texts(width)
        + EDGE_CASE_TEXTS
        + [EDGE_CASE_TEXTS[-1] + " and a little more", None]
    )
    components_df = jaccard_classes(
        make_documents_df(spark, texts, key="clash", size="clash"),
        width,
        threshold,
        100_000,
        band_rows,
    )
    assert_rows(components_df, brute_force_pairs(texts, width, threshold))


def test_similarity_threshold_is_inclusive(spark):
    texts = [
        " ".join(f"w{i}" for i in range(*span))
        for span in [(0, 23), (0, 20), (100, 123), (100, 119)]
    ]
    expected = [(0, 20, 0, 1), (1, 17, 0, 1), (2, 20, 2, 0), (3, 16, 3, 0)]
    assert_rows(jaccard_classes(make_documents_df(spark, texts), 4, 0.85), expected)


def test_duplicate_and_null_ids_count_as_documents(spark):
    docs_df = make_documents_df(
        spark, ["a b", "a b", "c d", "A B", "e", ""], ids=[7, 7, 7, None, None, 9]
    )
    expected = [
        (7, 1, 7, 2),
        (7, 1, 7, 2),
        (7, 1, 7, 0),
        (None, 1, 7, 2),
        (None, 1, None, 0),
        (9, 0, 9, 0),
    ]
    assert_rows(jaccard_classes(docs_df), expected)


def test_deduplication_keeps_one_row_per_component_and_preserves_columns(spark):
    text = generate_text(100, 1)
    texts = [text + " more", text, text, text, "alone", "no id", None, ""]
    docs_df = make_documents_df(
        spark, texts, ids=[3, 2, 2, None, 3, None, 5, 6], key="k", row="r", member="m"
    )
    expected = [(2, text), (3, "alone"), (None, "no id"), (5, None), (6, "")]
    assert_rows(
        drop_near_duplicates(docs_df), [(*row, "k", "r", "m") for row in expected]
    )


@pytest.mark.parametrize("texts", [[], [None, " "]])
def test_handles_empty_or_blank_input(spark, texts):
    assert_rows(
        jaccard_classes(make_documents_df(spark, texts)),
        brute_force_pairs(texts, 5, 0.8),
    )


def test_sparse_product_matches_dense_product():
    rng = np.random.default_rng(0)
    density = rng.choice([0.02, 0.9], 5000)
    left = rng.random((40, 5000)) < density
    right = rng.random((30, 5000)) < density
    assert (
        sparse_product(np.nonzero(left), np.nonzero(right), (40, 30))
        == left.astype(int) @ right.T
    ).all()


def test_query_matches_brute_force_on_stored_documents(spark, shop_root):
    assert_rows(
        jaccard_components(spark, shop_root),
        brute_force_pairs(read_document_texts(shop_root), 4, 0.85),
    )
