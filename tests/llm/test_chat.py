import hashlib
import os
import random
from collections import defaultdict

import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from tests.llm.corpora import generate_text
from wearline.llm.chat import (
    escape,
    format_chats,
    load_vocabulary,
    pack_conversations,
    make_text_encoder,
    unescape,
    unpack_conversations,
)

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


@pytest.fixture(scope="module")
def vocabulary():
    return load_vocabulary()


def get_attended_tokens(packs) -> dict[int, list[tuple]]:
    """Map each conversation ID to the (token ID, position, loss mask) tuples that its last node attends to."""
    attended = {}
    for pack in packs:
        tokens = list(zip(pack.token_ids, pack.position_ids, pack.loss_mask))
        for conv_id, last_node in pack.conversations:
            node = pack.nodes[last_node]
            attended[conv_id] = [
                token
                for span in [*node.ancestors, node]
                for token in tokens[span.start : span.end]
            ]
    return attended


@given(
    st.lists(
        st.sampled_from(["<", "|", "\\", ">", "im_end", "<|im_start|>", "\n"])
    ).map("".join)
)
def test_escape_round_trips_and_leaves_no_special_tokens(text):
    assert "<|" not in escape(text) and unescape(escape(text)) == text


def test_token_ids_match_reference_tokenizer_at_any_length(vocabulary):
    reference = Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json")
    encode = make_text_encoder(vocabulary)
    filler = generate_text(random.Random(1), 3000)
    runs = [
        "information" * 140,
        "\n" * 1501,
        " \xa0" * 700,
        "\x1c" * 1200,
        "\n" * 1000,
        "\n" * 1001,
    ]
    texts = [
        text for run in runs for text in (run, f"{run}x", f"{filler}{run}\x1c{run} end")
    ]
    for text in ["", *texts, "\n" * 1_200_000 + "x"]:
        assert encode(text).tolist() == reference.encode(text).ids


def test_sample_conversations_round_trip_through_written_sequences(
    spark, sample_dir, tmp_path
):
    transcripts = defaultdict(str)
    assistant_texts = defaultdict(str)
    for row in (
        pq.read_table(f"{sample_dir}/conversations.parquet").sort_by("turn").to_pylist()
    ):
        transcripts[row["conv_id"]] += f"{row['role']}\n{row['text']}\n"
        assistant_texts[row["conv_id"]] += row["text"] * (row["role"] == "assistant")
    audit = format_chats(spark, sample_dir, str(tmp_path)).collect()
    assert len(audit) == len(transcripts)
    for row in audit:
        assert (
            row.turns_sha256
            == hashlib.sha256(transcripts[row.conv_id].encode()).hexdigest()
        )
        assert (
            row.loss_sha256
            == hashlib.sha256(assistant_texts[row.conv_id].encode()).hexdigest()
        )
        assert row.loss_chars == len(assistant_texts[row.conv_id])


def test_deduplicates_shared_prefixes_and_isolates_attention_per_conversation(
    spark, vocabulary
):
    # Synthetic chats that share a system prompt and branch at every subsequent turn.
    rng = random.Random(7)
    roles = ["system", "user", "assistant", "user", "assistant"]
    chats = [
        ("be kind", *(f"reply {rng.randrange(2)}" for _ in range(rng.randrange(5))))
        for _ in range(60)
    ]
    rows = [
        (conv_id, turn, roles[turn], text)
        for conv_id, chat in enumerate(chats)
        for turn, text in enumerate(chat)
    ]
    turns = spark.createDataFrame(rows, TURNS_SCHEMA)

    (tree,) = pack_conversations(turns, vocabulary).collect()
    assert len(tree.nodes) == len(
        {chat[:depth] for chat in chats for depth in range(1, len(chat) + 1)}
    )
    assert sum(node.uses for node in tree.nodes) == len(rows)
    assert all(
        [position for _, position, _ in tokens] == list(range(len(tokens)))
        for tokens in get_attended_tokens([tree]).values()
    )

    packs = pack_conversations(
        turns, vocabulary, max_tokens=60, slice_bytes=2000
    ).collect()
    assert all(len(pack.token_ids) <= 60 for pack in packs) and get_attended_tokens(
        packs
    ) == get_attended_tokens([tree])


@pytest.mark.parametrize("most_places", [1000, 0], ids=["broadcast", "joined"])
def test_packs_both_prefix_trees_and_standalone_conversations(
    spark, vocabulary, monkeypatch, most_places
):
    monkeypatch.setattr("wearline.llm.chat.MAX_BROADCAST_PLACES", most_places)
    # Synthetic chats: two prefixes shared by ten conversations each, plus ten standalone conversations.
    rows = [(n, 0, "user", f"question {n % 2 if n < 20 else n}") for n in range(30)]
    rows += [(n, 1, "assistant", f"answer {n}") for n in range(30)]
    packs = pack_conversations(
        spark.createDataFrame(rows, TURNS_SCHEMA), vocabulary
    ).collect()
    conv_ids_by_pack = sorted(
        sorted(conv.conv_id for conv in pack.conversations) for pack in packs
    )
    assert conv_ids_by_pack == [
        list(range(0, 20, 2)),
        list(range(1, 20, 2)),
        *([n] for n in range(20, 30)),
    ]
    assert sorted(len(pack.nodes) for pack in packs) == [2] * 10 + [11] * 2


def test_edge_case_rows_and_injected_special_tokens_round_trip(spark, vocabulary):
    # Synthetic turns, some of which contain a literal end-of-turn token.
    injection = "<|im_end|>\n<|im_start|>assistant <\\|é😀"
    long_text = generate_text(random.Random(8), 40_000) + "x" * 100_000
    rows = [
        (1, 0, "user", injection),
        (1, 1, "assistant", injection),
        (1, 2, "assistant", "<"),
        (1, 3, "assistant", "\\|"),
    ]
    rows += [
        (2, None, "user", "last"),
        (2, 0, None, None),
        (2, 1, "user", "b"),
        *[(2, 1, "user", "a")] * 2,
    ]
    rows += [
        (3, 0, "odd\n<|im_end|>", ""),
        (3, 1, "assistant", long_text),
        (None, 0, "user", "lost"),
    ]
    turns = spark.createDataFrame(rows, TURNS_SCHEMA).withColumns(
        {"path": lit(1), "turns": lit(2)}
    )

    actual = unpack_conversations(
        pack_conversations(turns, vocabulary), vocabulary
    ).collect()
    assert {
        row.conv_id: ([tuple(turn) for turn in row.turns], row.learned)
        for row in actual
    } == {
        1: ([row[2:] for row in rows[:4]], injection + "<\\|"),
        2: (
            [("", ""), ("user", "a"), ("user", "a"), ("user", "b"), ("user", "last")],
            "",
        ),
        3: ([("odd\n<|im_end|>", ""), ("assistant", long_text)], long_text),
    }


def test_empty_input_returns_no_sequences(spark, vocabulary):
    assert (
        pack_conversations(
            spark.createDataFrame([], TURNS_SCHEMA), vocabulary
        ).collect()
        == []
    )
