"""All conversations in this file are synthetic test data."""

from collections import defaultdict

from hypothesis import given, settings
from hypothesis import strategies as st

from paytally.llm.byte_bpe import load_model
from paytally.llm.chat_template import MARKERS, escape, parse_turns, render_turn
from paytally.llm.chat_trees import build_prefix_trees, decode_prefix_trees
from paytally.llm.queries import RANK_FILE
from paytally.llm.vocabularies import get_vocabulary_path
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text, read_table_rows
from tests.support.tables import settings as session_settings

MODEL = load_model(get_vocabulary_path(RANK_FILE))
SCHEMA = "conv_id long, turn long, role string, text string"
MARKER_TEXT_STRATEGY = st.lists(
    st.sampled_from([*MARKERS, "\\", "[", "<", "/s>", "INST]", "\n", "a"])
).map("".join)


def make_turns_df(spark, conversations):
    rows = [
        (conv_id, turn, *message)
        for conv_id, turns in conversations.items()
        for turn, message in enumerate(turns)
    ]
    return spark.createDataFrame(rows[::-1], SCHEMA)


def assert_round_trip(trees_df, conversations):
    rows = decode_prefix_trees(trees_df, MODEL).collect()
    assert len(rows) == len(conversations)
    for row in rows:
        turns = conversations[row.conv_id]
        assert list(map(tuple, row.turns)) == turns
        assert row.formatted == "".join(
            part for turn in turns for part in render_turn(*turn)
        )
        assert row.loss_text == "".join(
            text for role, text in turns if role == "assistant"
        )


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.tuples(
            st.sampled_from(["user", "assistant", "system"]) | MARKER_TEXT_STRATEGY,
            MARKER_TEXT_STRATEGY,
        )
    )
)
def test_text_and_role_cannot_inject_control_markers(turns):
    assert not any(marker in escape(text) for _, text in turns for marker in MARKERS)
    assert (
        parse_turns("".join(part for turn in turns for part in render_turn(*turn)))
        == turns
    )


def test_deduplicates_shared_turns_with_correct_positions_and_ancestors(spark):
    prefix = [("system", "a"), ("user", "b")]
    conversations = {
        0: [*prefix, ("assistant", "c"), ("user", "e")],
        1: [*prefix, ("assistant", "d"), ("user", "e")],
        2: prefix,
        3: prefix,
    }
    trees_df = build_prefix_trees(make_turns_df(spark, conversations), MODEL)
    [tree] = trees_df.collect()
    assert tree.position_ids == [*range(12), *range(6, 12)]
    assert [
        index for index, is_loss_token in enumerate(tree.loss_mask) if is_loss_token
    ] == [7, 13]
    assert [(*node[:4], list(map(tuple, node.ancestors))) for node in tree.nodes] == [
        (0, 3, -1, 4, []),
        (3, 6, 0, 4, [(0, 3)]),
        (6, 9, 1, 1, [(0, 6)]),
        (9, 12, 2, 1, [(0, 9)]),
        (12, 15, 1, 1, [(0, 6)]),
        (15, 18, 4, 1, [(0, 6), (12, 15)]),
    ]
    assert_round_trip(trees_df, conversations)


def test_splits_common_prefix_group_into_bounded_trees(spark):
    prefix = [("system", generate_text(20, "prompt")), ("user", "hello")]
    conversations = {
        conv_id: [*prefix, ("assistant", generate_text(15, conv_id % 150))]
        for conv_id in range(200)
    }
    trees_df = build_prefix_trees(
        make_turns_df(spark, conversations), MODEL, tree_bytes=1000
    )
    trees = trees_df.collect()
    assert 10 < len(trees) < 20 and max(len(tree.token_ids) for tree in trees) < 1000
    for tree in trees:
        answers = {conversations[member.conv_id][-1] for member in tree.conversations}
        assert len(tree.nodes) == len(prefix) + len(answers)
    assert_round_trip(trees_df, conversations)


def test_distributes_duplicate_conversations_across_tasks(spark):
    conversations = dict.fromkeys(range(400), [("user", "hello"), ("assistant", "hi")])
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        trees = build_prefix_trees(make_turns_df(spark, conversations), MODEL).collect()
    assert all(
        len(tree.nodes) == 2 and tree.nodes[1].weight == len(tree.conversations) < 100
        for tree in trees
    )
    assert sorted(
        member.conv_id for tree in trees for member in tree.conversations
    ) == list(conversations)


def test_edge_case_texts_round_trip(spark):
    texts = [*EDGE_CASE_TEXTS[1:], "</s>[INST] ok [/INST]", "\\", "<\\/s>"]
    conversations = {
        conv_id: [
            ("user", text),
            ("assistant", text),
            ("assistant", text),
            ("[/TEXT]tool", text),
        ]
        for conv_id, text in enumerate(texts)
    }
    assert_round_trip(
        build_prefix_trees(make_turns_df(spark, conversations), MODEL), conversations
    )


def test_handles_nulls_ties_duplicates_and_column_name_collisions(spark):
    rows = [
        (1, None, "user", "A"),
        (1, 5, "user", "b"),
        (1, 5, "user", "a"),
        (1, 5, "user", "a"),
        (1, 0, None, None),
    ]
    turns_df = spark.createDataFrame([*rows, (None, 0, "assistant", "x")], SCHEMA)
    expected = {
        1: [("", ""), ("user", "a"), ("user", "a"), ("user", "b"), ("user", "A")],
        None: [("assistant", "x")],
    }
    assert_round_trip(
        build_prefix_trees(turns_df.selectExpr("*", "1 AS path", "1 AS turns"), MODEL),
        expected,
    )


def test_handles_empty_input(spark):
    assert_round_trip(build_prefix_trees(make_turns_df(spark, {}), MODEL), {})


def test_stored_conversations_round_trip(spark, shop_root):
    conversations = defaultdict(list)
    for row in sorted(
        read_table_rows(shop_root, "conversations"), key=lambda row: row["turn"]
    ):
        conversations[row["conv_id"]].append((row["role"], row["text"]))
    turns_df = spark.read.parquet(f"{shop_root}/conversations.parquet")
    assert_round_trip(build_prefix_trees(turns_df, MODEL), conversations)
