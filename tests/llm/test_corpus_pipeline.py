from itertools import pairwise

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from paytally.llm.vocabularies import get_vocabulary_path
from tests.llm.corpus import make_documents_df, make_labels_df, generate_text
from tests.support.tables import assert_rows

# The low-quality text, toxic text and card number are synthetic test data.
CARD_NUMBER = "4111111111111111"
CASES = {
    100: generate_text(80, "clean"),
    101: generate_text(80, "junk").replace(" ", "$$$ "),
    102: generate_text(80, "rude") + " you wretch",
    103: generate_text(80, "clean") + " again",
    104: f"{generate_text(3000, 'private')} {CARD_NUMBER}",
    105: None,
    106: "",
}


def write_corpus(spark, root, texts, ids, **labels):
    make_documents_df(
        spark, texts, ids, kept="k", toxic="t", row="r", pii_kinds="p"
    ).write.parquet(f"{root}/documents.parquet")
    make_labels_df(spark, **labels).write.parquet(f"{root}/labels.parquet")
    return str(root)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    examples = [generate_text(80, seed) for seed in range(90)]
    examples[:20] = [text.replace(" ", "$$$ ") for text in examples[:20]]
    examples[20:40] = [f"{text} you wretch" for text in examples[20:40]]
    labels = {"quality": [0] * 20 + [1] * 70, "toxic": [0] * 20 + [1] * 20 + [0] * 50}
    texts = [*examples, *CASES.values(), CASES[100]]
    ids = [*range(90), *CASES, 100]
    root = write_corpus(spark, tmp_path, texts, ids, **labels)
    stage_dfs = [spark.read.parquet(f"{root}/documents.parquet")]
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, stage_dfs[-1], root).write.parquet(f"{root}/{name}")
        stage_dfs.append(spark.read.parquet(f"{root}/{name}"))

    assert all(df.schema == stage_dfs[0].schema for df in stage_dfs[:-1])
    retained_ids = [{row.doc_id for row in df.collect()} for df in stage_dfs]
    dropped_ids = [before - after for before, after in pairwise(retained_ids)]
    assert dropped_ids == [
        {*range(20), 101, 105, 106},
        {*range(20, 40), 102},
        {103},
        set(),
        set(),
    ]
    cleaned_rows = stage_dfs[-2].collect()
    assert [row[2:] for row in cleaned_rows] == [("k", "t", "r", "p")] * 52
    pieces = stage_dfs[-1].where("doc_id = 104").orderBy("piece").collect()
    tokens = np.frombuffer(b"".join(piece.ids for piece in pieces), "<u4")
    packed_text = Tokenizer.from_file(get_vocabulary_path("byte_bpe_50k.json")).decode(
        tokens[:-1].tolist()
    )
    assert (
        packed_text[:-16] == CASES[104][:-16]
        and packed_text[-16:].isdigit()
        and CARD_NUMBER not in packed_text
    )


@pytest.mark.parametrize(
    "name, staying",
    [
        ("quality_rules", [3, 3, None]),
        ("toxicity", [1, 2, 3, 3, None]),
        ("near_duplicates", [1, 2, 3, None]),
        ("pii", [1, 2, 3, 3, None]),
        ("packing", [1, 2, 3, 3, None]),
    ],
)
def test_stage_handles_nulls_duplicates_long_text_and_column_name_collisions(
    spark, tmp_path, name, staying
):
    texts = {1: None, 2: "", 3: CASES[100], None: generate_text(60_000, "long")}
    ids = [1, 2, 3, 3, None]
    root = write_corpus(
        spark,
        tmp_path,
        [texts[doc_id] for doc_id in ids],
        ids,
        quality=[None],
        toxic=[None],
    )
    result_df = dict(corpus_pipeline.STAGES)[name](
        spark, spark.read.parquet(f"{root}/documents.parquet"), root
    )
    if name == "packing":
        assert_rows(result_df.where("piece = 0").select("doc_id"), zip(staying))
    else:
        assert_rows(
            result_df,
            [(doc_id, texts[doc_id], "k", "t", "r", "p") for doc_id in staying],
        )


def test_handles_empty_corpus(spark, tmp_path):
    root = write_corpus(spark, tmp_path, [], [], quality=[], toxic=[])
    assert corpus_pipeline.run(spark, root).collect() == []
