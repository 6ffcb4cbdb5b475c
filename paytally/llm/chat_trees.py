"""Chat training examples as prefix trees, where conversations with a common prefix share its tokens.

Sorting conversations by their turn hashes gives a depth-first traversal of their trie, so each adds only
the turns after its common prefix with the previous one. Conversations are range-partitioned and split into
trees of bounded size, which avoids task skew even if a third of them start with the same prompt.
"""

from collections.abc import Callable, Iterable, Iterator
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from paytally.llm.batches import clean_text
from paytally.llm.byte_bpe import Codec
from paytally.llm.chat_template import MARKERS, parse_turns, render_turn, unescape

TREE_BYTES = 2**15

_ROW_BATCH_SIZE = 64
_TREE_SCHEMA = """
    token_ids array<int>, position_ids array<int>, loss_mask array<boolean>,
    nodes array<struct<
        start: int, end: int, parent: int, weight: int, ancestors: array<struct<start: int, end: int>>
    >>,
    conversations array<struct<conv_id: {id_type}, node: int>>
"""
_DECODED_SCHEMA = "conv_id {id_type}, formatted string, turns array<struct<role: string, text: string>>, loss_text string"


def _attention_intervals(node: dict) -> list[dict]:
    """Return the token intervals of a node and its ancestors, merging adjacent intervals."""
    ancestors = node["ancestors"]
    if ancestors and ancestors[-1]["end"] == node["start"]:
        return [*ancestors[:-1], {"start": ancestors[-1]["start"], "end": node["end"]}]
    return [*ancestors, {"start": node["start"], "end": node["end"]}]


class _PrefixTree:
    """A prefix tree built in depth-first order. ``size`` is the rendered text in bytes plus one per conversation."""

    def __init__(self, first_conversation: dict):
        self.size = 0
        self._nodes = []
        self._conversations = []
        self._rendered = []
        self._path: list[tuple[dict, int]] = []
        self.add(first_conversation)
        self.first_size = self.size

    def add(self, conversation: dict) -> None:
        for depth, turn in enumerate(conversation["turns"]):
            if depth == len(self._path) or self._path[depth][0] != turn:
                self._path[depth:] = [(turn, len(self._nodes))]
                self._nodes.append(
                    {"parent": self._path[depth - 1][1] if depth else -1, "weight": 0}
                )
                parts = render_turn(turn["role"], turn["text"])
                self._rendered.append((turn["role"], parts))
                self.size += sum(len(part.encode()) for part in parts)
            node_index = self._path[depth][1]
            self._nodes[node_index]["weight"] += 1
        self._conversations.append(
            {"conv_id": conversation["conv_id"], "node": node_index}
        )
        self.size += 1

    def texts(self) -> list[str]:
        return [text for _, parts in self._rendered for text in parts[1::2]]

    def as_row(
        self, encoded: Iterator[np.ndarray], marker_ids: dict[str, list[int]]
    ) -> dict:
        """Convert the tree to a training example. ``encoded`` must yield the token ids of ``texts()`` in order."""
        segments = []
        segment_loss_mask = []
        positions = []
        end = 0
        for node, (role, parts) in zip(self._nodes, self._rendered):
            node_segments = [
                next(encoded) if i % 2 else marker_ids[part]
                for i, part in enumerate(parts)
            ]
            segments += node_segments
            segment_loss_mask += [
                i % 2 == 1 and role == "assistant" for i in range(len(parts))
            ]
            ancestors = (
                _attention_intervals(self._nodes[node["parent"]])
                if node["parent"] >= 0
                else []
            )
            start = end
            end = end + sum(map(len, node_segments))
            node.update(start=start, end=end, ancestors=ancestors)
            positions.append(
                np.arange(end - start)
                + sum(interval["end"] - interval["start"] for interval in ancestors)
            )
        return {
            "token_ids": np.concatenate(segments, dtype=np.int32),
            "position_ids": np.concatenate(positions, dtype=np.int32),
            "loss_mask": np.repeat(segment_loss_mask, list(map(len, segments))),
            "nodes": self._nodes,
            "conversations": self._conversations,
        }


def _iter_prefix_trees(
    sorted_conversations: Iterable[dict], tree_bytes: int
) -> Iterator[_PrefixTree]:
    for _, group in groupby(
        sorted_conversations, lambda conversation: conversation["turns"][0]
    ):
        tree = _PrefixTree(next(group))
        for conversation in group:
            if tree.size - tree.first_size < tree_bytes:
                tree.add(conversation)
            else:
                yield tree
                tree = _PrefixTree(conversation)
        yield tree


def _iter_batches(items: Iterator) -> Iterator[list]:
    return iter(lambda: list(islice(items, _ROW_BATCH_SIZE)), [])


def _map_partitions(
    df: DataFrame, func: Callable[[Iterable], Iterator[dict]], schema: str
) -> DataFrame:
    """Apply ``func`` to each partition, emitting results in small batches to limit memory usage."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for results in _iter_batches(
            func(row for batch in batches for row in batch.to_struct_array())
        ):
            yield pa.RecordBatch.from_pylist(results, arrow_schema)

    return df.mapInArrow(process_batches, schema)


def build_prefix_trees(
    turns: DataFrame, model: bytes, tree_bytes: int = TREE_BYTES
) -> DataFrame:
    """Convert ``(conv_id, turn, role, text)`` rows to one row per prefix tree, tokenised with a ``byte_bpe`` model.

    ``token_ids``, ``position_ids`` and ``loss_mask`` are in depth-first order. Control markers take the ids after
    the vocabulary, in ``MARKERS`` order, and the loss mask selects assistant text. Each entry in ``nodes`` is a
    turn with the token range ``[start, end)``. These tokens attend causally to each other and fully to the
    intervals in ``ancestors``. ``parent`` is -1 for the first turn, and ``weight`` counts the conversations
    that share the turn, for scaling its loss. ``conversations`` maps each ``conv_id`` to its last ``node``.

    A tree ends once it has grown by ``tree_bytes`` beyond its first conversation, or at a partition boundary;
    the next tree repeats the shared turns. Conversations are never split, so each must fit in one row, as a
    document must.

    A null role or text is treated as empty. Turns are ordered by ``turn``, nulls last, then by role and text;
    duplicate rows become duplicate turns. Rows with a null ``conv_id`` form one conversation. Other columns are
    ignored, and empty input returns no rows.
    """

    def encode_partition(rows: Iterable[pa.StructScalar]) -> Iterator[dict]:
        codec = Codec(model)
        encoder = codec.encoder()
        marker_ids = {
            marker: [token_id] for token_id, marker in enumerate(MARKERS, codec.size)
        }
        for trees in _iter_batches(
            _iter_prefix_trees((row.as_py() for row in rows), tree_bytes)
        ):
            id_lists = encoder.encode(
                pa.array([text for tree in trees for text in tree.texts()])
            )
            encoded = iter(
                np.split(id_lists.values.to_numpy(), id_lists.offsets.to_numpy()[1:-1])
            )
            yield from (tree.as_row(encoded, marker_ids) for tree in trees)

    message = F.struct(
        clean_text("role").alias("role"), clean_text().alias("text")
    ).alias("said")
    sorted_turns = F.array_sort(
        F.collect_list(F.struct(F.isnull("turn"), "turn", message))
    ).said
    conversations = turns.groupBy("conv_id").agg(sorted_turns.alias("turns"))
    keyed_df = conversations.withColumn(
        "path", F.transform("turns", lambda turn: F.xxhash64(turn))
    )
    # Include conv_id in the sort key to spread duplicates of a frequent conversation across partitions.
    sorted_df = (
        keyed_df.repartitionByRange("path", "conv_id")
        .sortWithinPartitions("path", "conv_id")
        .drop("path")
    )
    return _map_partitions(
        sorted_df,
        encode_partition,
        _TREE_SCHEMA.format(
            id_type=sorted_df.schema["conv_id"].dataType.simpleString()
        ),
    )


def decode_prefix_trees(trees: DataFrame, model: bytes) -> DataFrame:
    """Reconstruct each conversation using only the tokens that its last turn attends to, without a shuffle.

    Returns ``conv_id``, the ``formatted`` text, the ``turns`` parsed from it, and ``loss_text``, the
    unescaped text selected by the loss mask.
    """

    def decode_partition(rows: Iterable[pa.StructScalar]) -> Iterator[dict]:
        codec = Codec(model, MARKERS)
        for tree in rows:
            ids, mask = (
                tree[name].values.to_numpy(zero_copy_only=False)
                for name in ("token_ids", "loss_mask")
            )
            for node_index, conversations in groupby(
                tree["conversations"].as_py(), itemgetter("node")
            ):
                intervals = _attention_intervals(tree["nodes"][node_index].as_py())
                indices = np.concatenate(
                    [
                        np.arange(interval["start"], interval["end"])
                        for interval in intervals
                    ]
                )
                text, loss_text = (
                    codec.decode(pa.array([ids[indices], ids[indices[mask[indices]]]]))
                    .cast("string")
                    .to_pylist()
                )
                decoded = {
                    "formatted": text,
                    "turns": parse_turns(text),
                    "loss_text": unescape(loss_text),
                }
                yield from (conversation | decoded for conversation in conversations)

    id_type = (
        trees.schema["conversations"]
        .dataType.elementType["conv_id"]
        .dataType.simpleString()
    )
    projected_df = trees.select("token_ids", "loss_mask", "nodes", "conversations")
    return _map_partitions(
        projected_df, decode_partition, _DECODED_SCHEMA.format(id_type=id_type)
    )
