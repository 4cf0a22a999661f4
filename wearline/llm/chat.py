"""Format conversations for training as prefix trees, so that shared prefixes are computed once.

Conversations that begin with the same turns, such as a shared system prompt or several answers to one
question, are merged into a tree with one node per turn. Each node's tokens appear once, in depth-first
order. Position ids count along the path from the root, and a node may attend to the intervals of its
ancestors and, causally, to itself. The model therefore sees each conversation as an independent sequence.

A turn is formatted as `<|im_start|>role\\ntext<|im_end|>\\n`. The markers are special tokens, and texts
are escaped so that they cannot be mistaken for a marker, even after decoding.
"""

import base64
import os
import re
from collections.abc import Callable, Iterator
from functools import cache, partial
from itertools import cycle, groupby
from pathlib import Path
from urllib.parse import quote, unquote

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    floor,
    isnull,
    length,
    lit,
    octet_length,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from wearline.llm.arrays import counts_to_offsets
from wearline.llm.distributed import checkpoint_and_release_shuffle, running_totals

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"
LOSS_ROLE = "assistant"
VOCABULARY_FILE = "byte_bpe_50k.tiktoken"
# Pre-tokenization regex that byte-level BPE applies before merging.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# The part of a long whitespace run that SPLIT_PATTERN treats as one word. Its lookahead fails on very long runs.
LONG_WHITESPACE_RUN = re.compile(r"([^\S\x1c-\x1f]{1000,}(?![\S\x1c-\x1f]))")

MAX_TOKENS = 16_384
# The conversations of a large tree are distributed across tasks in slices of this many bytes.
SLICE_BYTES = 1 << 20
# Approximate per-turn overhead of the role and markers.
TURN_BYTES = 32
ROWS_PER_BATCH = 128
# Broadcast threshold for the conversations' offsets within their trees, in rows of three values each.
MAX_BROADCAST_PLACES = 500_000

INTERVAL = pa.struct([("start", pa.int32()), ("end", pa.int32())])
PACKS_SCHEMA = pa.schema(
    [
        ("pack_id", pa.int64()),
        ("token_ids", pa.list_(pa.int32())),
        ("position_ids", pa.list_(pa.int32())),
        ("loss_mask", pa.list_(pa.bool_())),
        (
            "nodes",
            pa.list_(
                pa.struct(
                    [*INTERVAL, ("ancestors", pa.list_(INTERVAL)), ("uses", pa.int32())]
                )
            ),
        ),
        (
            "conversations",
            pa.list_(pa.struct([("conv_id", pa.int64()), ("last_node", pa.int32())])),
        ),
    ]
)


def escape(text: str) -> str:
    """Insert a backslash into every `<|`. If backslashes are already there, add one more so it is reversible."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text) if "|" in text else text


def unescape(text: str) -> str:
    """Reverse `escape`."""
    return re.sub(r"<\\(\\*)\|", r"<\1|", text) if "|" in text else text


def load_vocabulary(path: str | None = None) -> list[bytes]:
    """Load a byte-level BPE rank file (by default from `TOKENIZER_DIR`) in id order, and append the two markers."""
    lines = (
        Path(path or Path(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE))
        .read_bytes()
        .splitlines()
    )
    ranked = sorted(
        (int(rank), base64.b64decode(token)) for token, rank in map(bytes.split, lines)
    )
    return [token for _, token in ranked] + [TURN_START.encode(), TURN_END.encode()]


class _PrefixTree:
    """A prefix tree of turns, built depth-first. Conversations must be added in sorted order."""

    def __init__(self):
        self.n_tokens = 0
        self.token_ids = []
        self.position_ids = []
        self.loss_mask = []
        self.nodes, self.conversations = [], []
        self.path = []

    def add(
        self, conv_id: int, turns: list[tuple[np.ndarray, np.ndarray]], n_shared: int
    ) -> None:
        """Add a tokenized conversation that shares its first `n_shared` turns with the previous one."""
        del self.path[n_shared:]
        for tokens, loss_mask in turns[len(self.path) :]:
            ancestors = (
                attention_intervals(self.nodes[self.path[-1]]) if self.path else []
            )
            prefix_length = sum(
                interval["end"] - interval["start"] for interval in ancestors
            )
            self.path.append(len(self.nodes))
            self.nodes.append(
                dict(
                    start=self.n_tokens,
                    end=self.n_tokens + len(tokens),
                    ancestors=ancestors,
                    uses=0,
                )
            )
            self.token_ids.append(tokens)
            self.position_ids.append(
                np.arange(prefix_length, prefix_length + len(tokens), dtype=np.int32)
            )
            self.loss_mask.append(loss_mask)
            self.n_tokens += len(tokens)
        for node in self.path:
            self.nodes[node]["uses"] += 1
        self.conversations.append({"conv_id": conv_id, "last_node": self.path[-1]})

    def as_row(self) -> dict:
        return {
            "pack_id": self.conversations[0]["conv_id"],
            "token_ids": np.concatenate(self.token_ids),
            "position_ids": np.concatenate(self.position_ids),
            "loss_mask": np.concatenate(self.loss_mask),
            "nodes": self.nodes,
            "conversations": self.conversations,
        }


def attention_intervals(node: dict) -> list[dict]:
    """Return the token intervals from the root to the end of a node, merging adjacent ones."""
    ancestors = node["ancestors"]
    if ancestors and ancestors[-1]["end"] == node["start"]:
        return [*ancestors[:-1], {"start": ancestors[-1]["start"], "end": node["end"]}]
    return [*ancestors, {"start": node["start"], "end": node["end"]}]


def make_text_encoder(vocabulary: list[bytes]) -> Callable[[str], np.ndarray]:
    """Return a function that encodes text of any length to token ids, using the vocabulary without its markers."""
    import tiktoken

    ranks = dict(zip(vocabulary[:-2], range(len(vocabulary))))

    @cache
    def get_tokenizer(pattern: str) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "chat", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
        )

    def encode(text: str) -> np.ndarray:
        segments = zip(cycle([SPLIT_PATTERN, r"\s+"]), LONG_WHITESPACE_RUN.split(text))
        return np.concatenate(
            [
                get_tokenizer(pattern).encode_to_numpy(segment)
                for pattern, segment in segments
            ]
        )

    return encode


def _tokenize_turn(
    encode: Callable, markers: range, role: str, text: str
) -> tuple[np.ndarray, np.ndarray]:
    """Return a turn's token ids and loss mask. The text is encoded separately, so no token crosses its boundaries."""
    header = [markers[0], *encode(quote(role) + "\n")]
    footer = [markers[1], *encode("\n")]
    tokens = np.concatenate([header, encode(escape(text)), footer]).astype(np.int32)
    loss_mask = np.zeros(len(tokens), bool)
    loss_mask[len(header) : -len(footer)] = role == LOSS_ROLE
    return tokens, loss_mask


def _split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches into slices small enough to materialize as Python objects."""
    return (
        batch.slice(start, ROWS_PER_BATCH)
        for batch in batches
        for start in range(0, len(batch), ROWS_PER_BATCH)
    )


def _build_prefix_trees(
    batches: Iterator[pa.RecordBatch], vocabulary: Broadcast, max_tokens: int
) -> Iterator[pa.RecordBatch]:
    rows = (row for batch in _split_batches(batches) for row in batch.to_pylist())
    tokenize, packs = None, []
    for _, group_rows in groupby(rows, key=lambda row: (row["root"], row["part"])):
        if tokenize is None:
            tokenize = partial(
                _tokenize_turn,
                make_text_encoder(vocabulary.value),
                range(len(vocabulary.value))[-2:],
            )
        tree, prev_turns, tokenized = _PrefixTree(), [], []
        for row in group_rows:
            turns, n_shared = row["turns"], 0
            while (
                n_shared < min(len(turns), len(prev_turns))
                and turns[n_shared] == prev_turns[n_shared]
            ):
                n_shared += 1
            tokenized[n_shared:] = [tokenize(**turn) for turn in turns[n_shared:]]
            n_new_tokens = sum(len(tokens) for tokens, _ in tokenized[n_shared:])
            if (
                tree.n_tokens
                and n_new_tokens
                and tree.n_tokens + n_new_tokens > max_tokens
            ):
                packs.append(tree.as_row())
                tree = _PrefixTree()
            tree.add(row["conv_id"], tokenized, n_shared)
            prev_turns = turns
        packs.append(tree.as_row())
        if len(packs) >= ROWS_PER_BATCH:
            yield pa.RecordBatch.from_pylist(packs, PACKS_SCHEMA)
            packs = []
    if packs:
        yield pa.RecordBatch.from_pylist(packs, PACKS_SCHEMA)


def pack_conversations(
    turns: DataFrame,
    vocabulary: list[bytes],
    max_tokens: int = MAX_TOKENS,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Pack rows of `conv_id`, `turn`, `role` and `text` into training sequences, one prefix tree each.

    A sequence has `token_ids`, `position_ids`, a `loss_mask` over the assistant's texts, its `nodes`
    and its `conversations`. A node's `uses` is the number of conversations that include it, which is its
    loss weight. A tree that exceeds `max_tokens` or `slice_bytes` continues in a new sequence, which repeats
    only the shared prefix. Each conversation is held in memory whole and is never split or truncated.

    A null text or role is treated as empty. Null turn numbers sort last, and ties are broken by role, then text.
    Duplicate rows are kept as repeated turns. Rows with a null `conv_id` are dropped; other columns are ignored.
    """
    turns = (
        turns.where(col("conv_id").isNotNull())
        .fillna("", ["role", "text"])
        .select(
            col("conv_id").cast("long"), "turn", struct("role", "text").alias("said")
        )
    )

    def collect_sorted(value: Column) -> Column:
        return sort_array(
            collect_list(struct(isnull("turn"), "turn", value.alias("value")))
        )["value"]

    # Sorting by turn hashes makes conversations with a common prefix adjacent.
    summaries = checkpoint_and_release_shuffle(
        turns.groupBy("conv_id")
        .agg(
            collect_sorted(xxhash64("said")).alias("path"),
            F.sum(octet_length("said.text") + TURN_BYTES).alias("size"),
        )
        .withColumn("root", col("path")[0])
    )
    # Only conversations that share their first turn need an offset within a tree. If there are few enough
    # to broadcast, the texts are shuffled just once.
    shared_roots = summaries.groupBy("root").count().where(col("count") > 1)
    branches = checkpoint_and_release_shuffle(
        summaries.join(shared_roots, "root", "left_semi")
    )
    offsets = running_totals(branches, "root", ["path", "conv_id"], "size").select(
        "conv_id", "root", "total_before"
    )
    if branches.count() <= MAX_BROADCAST_PLACES:
        offsets = broadcast(offsets)

    vocabulary_bc = turns.sparkSession.sparkContext.broadcast(vocabulary)
    return (
        turns.join(offsets, "conv_id", "left")
        # A conversation with no shared prefix has a null root and gets its own part.
        .withColumn(
            "part", coalesce(floor(col("total_before") / slice_bytes), "conv_id")
        )
        .repartition("root", "part")
        .groupBy("root", "part", "total_before", "conv_id")
        .agg(collect_sorted(col("said")).alias("turns"))
        .sortWithinPartitions("root", "part", "total_before")
        .mapInArrow(
            partial(
                _build_prefix_trees, vocabulary=vocabulary_bc, max_tokens=max_tokens
            ),
            from_arrow_schema(PACKS_SCHEMA),
        )
    )


def unpack_conversations(packs: DataFrame, vocabulary: list[bytes]) -> DataFrame:
    """Decode each conversation as the model sees it, by following the attention intervals of its last node.

    Returns `conv_id`, the `formatted` text, the `turns` parsed from it, and the `learned` text selected
    by the loss mask. The last two are unescaped.
    """
    vocabulary_bc = packs.sparkSession.sparkContext.broadcast(
        pa.array(vocabulary, pa.large_binary())
    )
    turns_type = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))
    schema = pa.schema(
        {
            "conv_id": pa.int64(),
            "formatted": pa.string(),
            "turns": turns_type,
            "learned": pa.string(),
        }
    )

    def decode_batch(rows: pa.RecordBatch) -> Iterator[dict]:
        tokens = vocabulary_bc.value.take(rows["token_ids"].flatten())
        data = tokens.buffers()[2].to_pybytes()
        offsets = np.frombuffer(tokens.buffers()[1], np.int64, len(tokens) + 1)
        mask = rows["loss_mask"].flatten().to_numpy(zero_copy_only=False)
        loss_starts, loss_ends = (
            offsets[np.flatnonzero(np.diff(mask, prepend=False, append=False))]
            .reshape(-1, 2)
            .T
        )
        pack_starts = counts_to_offsets(rows["token_ids"].value_lengths().to_numpy())
        for pack_start, nodes, convs in zip(
            pack_starts, rows["nodes"].to_pylist(), rows["conversations"].to_pylist()
        ):
            for conv in convs:
                segments, loss_texts = [], []
                for interval in attention_intervals(nodes[conv["last_node"]]):
                    start = offsets[pack_start + interval["start"]]
                    end = offsets[pack_start + interval["end"]]
                    segments.append(data[start:end].decode())
                    runs = range(*loss_starts.searchsorted([start, end]))
                    loss_texts += [
                        unescape(data[loss_starts[run] : loss_ends[run]].decode())
                        for run in runs
                    ]
                formatted = "".join(segments)
                parsed = (
                    turn.partition(TURN_END)[0].split("\n", 1)
                    for turn in formatted.split(TURN_START)[1:]
                )
                turns = [
                    {"role": unquote(role), "text": unescape(text)}
                    for role, text in parsed
                ]
                yield dict(
                    conv_id=conv["conv_id"],
                    formatted=formatted,
                    turns=turns,
                    learned="".join(loss_texts),
                )

    def unpack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            pa.RecordBatch.from_pylist(list(decode_batch(rows)), schema)
            for rows in _split_batches(batches)
        )

    return packs.drop("position_ids").mapInArrow(
        unpack_partition, from_arrow_schema(schema)
    )


def audit_packs(packs: DataFrame, vocabulary: list[bytes]) -> DataFrame:
    """Compute per-conversation counts and digests from the packed sequences, to reconcile against the source."""
    lines = transform(
        "turns", lambda turn: concat(turn.role, lit("\n"), turn.text, lit("\n"))
    )
    return unpack_conversations(packs, vocabulary).select(
        "conv_id",
        size("turns").cast("long").alias("n_turns"),
        sha2(array_join(lines, ""), 256).alias("turns_sha256"),
        length("learned").cast("long").alias("loss_chars"),
        sha2("learned", 256).alias("loss_sha256"),
        length("formatted").cast("long").alias("formatted_chars"),
    )


def format_chats(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    vocabulary_path: str | None = None,
) -> DataFrame:
    """Write all conversations as training sequences to `chat_packs`, and audit the written output."""
    vocabulary = load_vocabulary(vocabulary_path)
    turns = spark.read.parquet(f"{data_dir}/conversations.parquet")
    pack_conversations(turns, vocabulary).write.mode("overwrite").parquet(
        f"{output_dir}/chat_packs"
    )
    return audit_packs(spark.read.parquet(f"{output_dir}/chat_packs"), vocabulary)
