import hashlib
import random
from collections import Counter
from itertools import accumulate, pairwise

import numpy as np
import pytest
from pyspark.sql.functions import lit
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tests.llm.corpora import DOCS_SCHEMA, generate_text
from wearline.llm.alignment import (
    Tokens,
    align,
    align_tokens,
    load_tokenizers,
    map_vocabularies,
    tokenizer_alignment,
)

# Synthetic fragments at whose boundaries the tokenizers are most likely to disagree.
TEXT_FRAGMENTS = [
    " ",
    " ",
    " ",
    "  ",
    "\n",
    "\t",
    "\r\n",
    "\xa0",
    " ",
    "　",
    "\x85",
    "\x1c",
    "\0",
    "'s",
    "'",
    "à",
    "…",
]
TEXT_FRAGMENTS += [
    "the",
    "ing",
    "A",
    "1234",
    ".",
    "?!",
    "日本語",
    "😀",
    "привет",
    "<|endoftext|>",
    "<s>",
    "<0x41>",
    "ﬁ",
    "é",
]


@pytest.fixture(scope="module")
def files():
    return load_tokenizers()


@pytest.fixture(scope="module")
def plainly_aligned(files):
    """Return a reference aligner that tokenizes a full text at once and derives groups and links from byte spans."""
    bpe_tokenizer = Tokenizer.from_buffer(files.byte_level)
    sp_model = SentencePieceProcessor(model_proto=files.pieces)
    bpe_tokenizer.encode_special_tokens = True

    def token_to_bytes(token_id):
        piece = sp_model.id_to_piece(token_id)
        return (
            bytes([int(piece[3:5], 16)])
            if sp_model.is_byte(token_id)
            else piece.replace("▁", " ").encode()
        )

    def reference_align(text):
        ids_b = sp_model.encode(text or "")
        if b"".join(map(token_to_bytes, ids_b)) != f" {text}".encode():
            return [], [], [], [], []
        encoding = bpe_tokenizer.encode(f" {text}", add_special_tokens=False)
        spans_a = list(pairwise(accumulate(map(len, encoding.tokens), initial=0)))
        spans_b = list(
            pairwise(
                accumulate(
                    (len(token_to_bytes(token_id)) for token_id in ids_b), initial=0
                )
            )
        )
        shared_ends = sorted({end for _, end in spans_a} & {end for _, end in spans_b})
        groups = [
            np.searchsorted(shared_ends, [end for _, end in spans]).tolist()
            for spans in (spans_a, spans_b)
        ]
        byte_to_token = [
            [i for i, span in enumerate(spans) for _ in range(*span)]
            for spans in (spans_a, spans_b)
        ]
        return encoding.ids, ids_b, *groups, sorted(set(zip(*byte_to_token)))

    return reference_align


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(1, 25))) for _ in range(1500)
    ]
    texts += [generate_text(rng, 80) for _ in range(20)] + [
        generate_text(rng, 70_000),
        "x" * 20_000,
        " " * 5000 + "x",
    ]
    return [None, "", " ", "a ▁ b", *texts, "", None]


def test_ids_groups_and_links_match_full_text_reference(
    spark, files, plainly_aligned, texts, monkeypatch
):
    # Force each batch to be tokenized in multiple chunks.
    monkeypatch.setattr("wearline.llm.alignment.SHARED_BYTES", 1000)
    actual = sorted(
        align_tokens(
            spark.createDataFrame(list(enumerate(texts)), DOCS_SCHEMA), files
        ).collect()
    )
    assert [row.doc_id for row in actual] == list(range(len(texts)))
    for row, text in zip(actual, texts):
        assert (*row[1:5], list(zip(row.links_a, row.links_b))) == plainly_aligned(
            text
        ), repr(text)[:200]
    assert [len(row.ids_a) for row in actual[:4]] == [0, 0, 2, 0]


@pytest.mark.parametrize(
    "max_broadcast_pairs", [10**6, 0], ids=["broadcast", "shuffled"]
)
def test_report_matches_brute_force(
    spark, files, plainly_aligned, texts, max_broadcast_pairs
):
    rows = [
        *enumerate(texts[:300]),
        (7, "twice over"),
        (7, "twice over"),
        (None, "without an id"),
    ]
    alignments = [plainly_aligned(text) for _, text in rows]
    pairs = [
        [(ids_a[i], ids_b[j]) for i, j in links]
        for ids_a, ids_b, _, _, links in alignments
    ]
    counts = Counter(pair for doc_pairs in pairs for pair in doc_pairs)
    max_counts = Counter()
    for (_, id_b), count in counts.items():
        max_counts[id_b] = max(max_counts[id_b], count)

    expected = Counter()
    for (doc_id, _), (ids_a, ids_b, groups_a, groups_b, _), doc_pairs in zip(
        rows, alignments, pairs
    ):
        sides, n_groups = ((ids_a, groups_a), (ids_b, groups_b)), len(set(groups_a))
        serialized = ";".join(
            "|".join(
                ",".join(
                    str(token)
                    for token, token_group in zip(*side)
                    if token_group == group
                )
                for side in sides
            )
            for group in range(n_groups)
        )
        digest = serialized and hashlib.sha256(serialized.encode()).hexdigest()
        stats = sum(counts[pair] == max_counts[pair[1]] for pair in doc_pairs), sum(
            counts[pair] for pair in doc_pairs
        )
        expected[
            doc_id, len(ids_a), len(ids_b), n_groups, len(doc_pairs), *stats, digest
        ] += 1

    docs = spark.createDataFrame(rows, DOCS_SCHEMA).withColumns(
        {"row": lit(0), "pairs": lit("clash")}
    )
    mapping, report = map_vocabularies(docs, files, max_broadcast_pairs)
    assert Counter(map(tuple, report.collect())) == expected
    assert set(map(tuple, mapping.collect())) == {
        (*pair, n, n == max_counts[pair[1]]) for pair, n in counts.items()
    }


def test_long_overlap_chain_forms_one_group():
    ends_a = np.array([*range(2, 2001, 2), 2003])
    ends_b = np.array([*range(1, 2000, 2), 2000, 2001, 2003])
    actual = align(
        *(Tokens(ends, ends, np.array([0, len(ends)])) for ends in (ends_a, ends_b))
    )
    assert (actual.groups_a.tolist(), actual.groups_b.tolist()) == (
        [0] * 1000 + [1],
        [0] * 1001 + [1, 1],
    )
    assert actual.link_offsets.tolist() == [0, 2002]


def test_handles_texts_without_tokens_and_empty_input(spark, files, tmp_path):
    # The first text is deliberately invalid UTF-8.
    docs = spark.sql(
        "VALUES (1, string(X'61FF62')), (2, ''), (3, NULL) AS docs(doc_id, text)"
    ).coalesce(1)
    assert sorted(map(tuple, map_vocabularies(docs, files)[1].collect())) == [
        (n, *[0] * 6, "") for n in (1, 2, 3)
    ]
    docs.limit(0).write.parquet(f"{tmp_path}/documents.parquet")
    assert tokenizer_alignment(spark, str(tmp_path), str(tmp_path)).collect() == []
