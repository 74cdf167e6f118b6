"""Pack conversations into prefix trees for training, so that shared leading turns are stored and computed once.

A tree's turns are flattened depth first into one token sequence. Each token keeps the position it would have in its
own conversation, and attends to the intervals of its ancestors and to the earlier tokens of its own turn. The model
therefore sees every conversation exactly as it would in a separate sequence.
"""

import re
from collections.abc import Callable, Iterator
from functools import partial
from itertools import batched, chain, groupby
from operator import itemgetter
from urllib.parse import quote, unquote

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from millrace.llm.batches import Batches, runs
from millrace.llm.vocabulary import Ranks, make_text_encoder, build_token_table
from millrace.operators.joins import lookup_join
from millrace.operators.ordering import running_sums

Turn = tuple[str, str]

# ChatML markers. A turn is serialized as: start marker, role, newline, text, end marker, newline.
TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"

_TREE_SCHEMA = """
    token_ids array<int>, position_ids array<int>, loss_mask array<boolean>,
    nodes array<struct<start: int, stop: int, parent: int, ancestors: array<struct<start: int, stop: int>>>>,
    conversations array<struct<conv_id: bigint, last_node: int>>
"""
_TRANSCRIPT_SCHEMA = "conv_id bigint, turns array<struct<role: string, text: string>>, loss_text string, formatted string"

_TURN_PATTERN = re.compile(
    f"{re.escape(TURN_START)}(.*?)\n(.*?){re.escape(TURN_END)}\n", re.DOTALL
)

_ROWS_PER_BATCH = 16


def escape(text: str) -> str:
    """Insert an extra backslash between "<" and a following "|", so that text cannot contain a ChatML marker."""
    return re.sub(r"<(\\*\|)", r"<\\\1", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*\|)", r"<\1", text)


def _get_path_intervals(node: dict) -> list[dict]:
    """Return the token intervals of a node's ancestors and the node itself, merging adjacent intervals."""
    ancestors = node["ancestors"]
    if ancestors and ancestors[-1]["stop"] == node["start"]:
        return [
            *ancestors[:-1],
            {"start": ancestors[-1]["start"], "stop": node["stop"]},
        ]
    return [*ancestors, {"start": node["start"], "stop": node["stop"]}]


class _PrefixTree:
    """An incrementally built prefix tree. Conversations that share a prefix must be added consecutively."""

    def __init__(self, encode_turn: Callable[[Turn], tuple[list[int], list[bool]]]):
        self._encode_turn = encode_turn
        self._children: dict[tuple[int | None, Turn], int] = {}
        self.row = {
            "token_ids": [],
            "position_ids": [],
            "loss_mask": [],
            "nodes": [],
            "conversations": [],
        }

    def _add_node(self, parent: int | None, turn: Turn) -> int:
        row, (ids, mask) = self.row, self._encode_turn(turn)
        ancestors = [] if parent is None else _get_path_intervals(row["nodes"][parent])
        start = len(row["token_ids"])
        position = sum(span["stop"] - span["start"] for span in ancestors)
        row["nodes"].append(
            {
                "start": start,
                "stop": start + len(ids),
                "parent": parent,
                "ancestors": ancestors,
            }
        )
        row["token_ids"] += ids
        row["loss_mask"] += mask
        row["position_ids"] += range(position, position + len(ids))
        return len(row["nodes"]) - 1

    def add(self, conv_id: int | None, turns: Iterator[Turn]) -> None:
        node = None
        for turn in turns:
            if (node, turn) not in self._children:
                self._children[node, turn] = self._add_node(node, turn)
            node = self._children[node, turn]
        self.row["conversations"].append({"conv_id": conv_id, "last_node": node})


def _make_turn_encoder(
    ranks: Ranks, trained_role: str
) -> Callable[[Turn], tuple[list[int], list[bool]]]:
    encode = make_text_encoder(ranks)
    start_id = max(ranks.values()) + 1

    def encode_turn(turn: Turn) -> tuple[list[int], list[bool]]:
        role, text = turn
        head = [start_id, *encode(f"{quote(role)}\n")]
        body = encode(escape(text))
        tail = [start_id + 1, *encode("\n")]
        return head + body + tail, [False] * len(head) + [role == trained_role] * len(
            body
        ) + [False] * len(tail)

    return encode_turn


def _build_trees(
    batches: Batches, ranks: Broadcast, trained_role: str
) -> Iterator[dict]:
    encode_turn = _make_turn_encoder(ranks.value, trained_role)
    rows = chain.from_iterable(batch.to_pylist() for batch in batches)
    for _, tree_rows in groupby(rows, itemgetter("root", "piece")):
        tree = _PrefixTree(encode_turn)
        for conv_id, turns in groupby(tree_rows, itemgetter("conv_id")):
            tree.add(conv_id, map(itemgetter("role", "text"), turns))
        yield tree.row


def _map_to_rows(
    df: DataFrame, make_rows: Callable[[Batches], Iterator[dict]], schema: str
) -> DataFrame:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def map_partition(batches: Batches) -> Batches:
        for rows in batched(make_rows(batches), _ROWS_PER_BATCH):
            yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    return df.mapInArrow(map_partition, schema)


def _assign_tree_positions(turns: DataFrame, tree_bytes: int) -> DataFrame:
    """Return each conversation's `root` turn hash, depth-first `offset` in that tree, and split index (`piece`).

    Only turn hashes are collected and sorted here, and large trees are sorted in slices.
    """
    turn_key = F.struct(
        F.col("turn").isNull(), "turn", F.xxhash64("role", "text").alias("content")
    )
    turn_bytes = (
        F.octet_length("role") + F.octet_length("text") + len(TURN_START + TURN_END)
    )
    paths = turns.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(turn_key))["content"].alias("path"),
        F.sum(turn_bytes).alias("size"),
    )
    ordered = running_sums(
        paths.withColumn("root", F.col("path")[0]),
        ["root"],
        ["path", "conv_id"],
        end=F.col("size"),
    )
    offset = F.col("end") - F.col("size")
    return ordered.select(
        "conv_id",
        "root",
        F.floor(offset / tree_bytes).alias("piece"),
        offset.alias("offset"),
    )


def build_prefix_trees(
    conversations: DataFrame,
    ranks: Ranks,
    trained_role: str = "assistant",
    tree_bytes: int = 1 << 17,
) -> DataFrame:
    """Convert rows of `conv_id`, `turn`, `role` and `text` into one row per prefix tree.

    Each row has `token_ids`, `position_ids` and a `loss_mask` selecting the texts of `trained_role`. `nodes` lists
    the turns, each with its token interval, its `parent` and the intervals of its `ancestors`; `stop` is exclusive.
    `conversations` maps each conversation to its last node. The ChatML markers use the two ids after the last rank.

    A tree is split once its conversations reach `tree_bytes`, measured before prefix deduplication. The remaining
    conversations go into additional trees that repeat the shared prefix, which spreads a very common first turn over
    many tasks. A conversation is never split or truncated: like a document, it must fit in a row.

    Turns are ordered by `turn` with nulls last, then by role and text; duplicate rows become repeated turns. A null
    role or text is treated as empty, and rows with a null `conv_id` form one conversation. Other columns are ignored.
    """
    text_cols = (
        F.coalesce(F.make_valid_utf8(F.col(name).cast("string")), F.lit(""))
        for name in ("role", "text")
    )
    key_cols = (F.col(name).cast("bigint") for name in ("conv_id", "turn"))
    turns = conversations.select(*key_cols, *text_cols).toDF(
        "conv_id", "turn", "role", "text"
    )
    sorted_turns = (
        lookup_join(turns, _assign_tree_positions(turns, tree_bytes), ["conv_id"])
        .repartition("root", "piece")
        .sortWithinPartitions(
            "root", "offset", F.asc_nulls_last("turn"), "role", "text"
        )
    )
    shared_ranks = conversations.sparkSession.sparkContext.broadcast(ranks)
    return _map_to_rows(
        sorted_turns,
        partial(_build_trees, ranks=shared_ranks, trained_role=trained_role),
        _TREE_SCHEMA,
    )


def _decode_trees(batches: Batches, table: Broadcast) -> Iterator[dict]:
    tokens = table.value.to_numpy(zero_copy_only=False)
    for tree in chain.from_iterable(batch.to_struct_array() for batch in batches):
        ids, mask = (
            tree[name].values.to_numpy(zero_copy_only=False)
            for name in ("token_ids", "loss_mask")
        )
        for conversation in tree["conversations"].as_py():
            intervals = _get_path_intervals(
                tree["nodes"][conversation["last_node"]].as_py()
            )
            path_indices = np.concatenate(
                [np.arange(span["start"], span["stop"]) for span in intervals]
            )
            path_tokens, path_mask = tokens[ids[path_indices]], mask[path_indices]
            formatted = b"".join(path_tokens).decode()
            turns = _TURN_PATTERN.findall(formatted)
            loss_texts = (
                b"".join(path_tokens[run]).decode()
                for run in runs(path_mask)
                if path_mask[run.start]
            )
            yield {
                "conv_id": conversation["conv_id"],
                "turns": [
                    {"role": unquote(role), "text": unescape(text)}
                    for role, text in turns
                ],
                "loss_text": "".join(map(unescape, loss_texts)),
                "formatted": formatted,
            }


def read_transcripts(trees: DataFrame, ranks: Ranks) -> DataFrame:
    """Reconstruct each conversation from the tokens that its last turn attends to.

    Returns `conv_id`, the `formatted` text, the `turns` parsed from it, and the unescaped `loss_text` selected by
    the loss mask.
    """
    table = trees.sparkSession.sparkContext.broadcast(
        build_token_table(ranks, [TURN_START, TURN_END])
    )
    projected = trees.select("token_ids", "loss_mask", "nodes", "conversations")
    return _map_to_rows(
        projected, partial(_decode_trees, table=table), _TRANSCRIPT_SCHEMA
    )


def transcript_digests(transcripts: DataFrame) -> DataFrame:
    """Compute sizes and SHA-256 digests of `read_transcripts` output, for validation against the source data."""
    lines = F.transform(
        "turns", lambda turn: F.concat(turn.role, F.lit("\n"), turn.text, F.lit("\n"))
    )
    return transcripts.select(
        "conv_id",
        F.size("turns").cast("bigint").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("loss_text").cast("bigint").alias("loss_chars"),
        F.sha2("loss_text", 256).alias("loss_sha256"),
        F.length("formatted").cast("bigint").alias("formatted_chars"),
    )
