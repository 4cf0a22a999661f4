import hashlib
import random
import re

import pyarrow.parquet as pq

from tests.llm.corpora import DOCS_SCHEMA, make_near_duplicate, generate_text
from wearline.llm.substrings import maximal_repeats, remove_repeats, substring_dedup


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def brute_force_dedup(
    texts: dict[int, str | None], width: int
) -> dict[int, tuple[int, int, str]]:
    seen_ngrams, results = set(), {}
    for doc_id, text in sorted(texts.items()):
        words, removed_indices = split_on_whitespace(text), set()
        for start in range(len(words) - width + 1):
            ngram = tuple(words[start : start + width])
            if ngram in seen_ngrams:
                removed_indices.update(range(start, start + width))
            seen_ngrams.add(ngram)
        deduped_text = " ".join(
            word for index, word in enumerate(words) if index not in removed_indices
        )
        results[doc_id] = (len(words), len(removed_indices), deduped_text)
    return results


def test_sample_documents_match_brute_force(spark, sample_dir):
    table = pq.read_table(f"{sample_dir}/documents.parquet").to_pydict()
    expected = brute_force_dedup(dict(zip(table["doc_id"], table["text"])), 20)
    assert {
        row.doc_id: tuple(row[1:])
        for row in substring_dedup(spark, sample_dir).collect()
    } == {
        doc_id: (n_words, n_removed, hashlib.sha256(deduped_text.encode()).hexdigest())
        for doc_id, (n_words, n_removed, deduped_text) in expected.items()
    }


def test_skewed_prefixes_and_edge_case_rows_match_brute_force(spark):
    rng = random.Random(1)
    passage = generate_text(rng, 30)
    base = generate_text(rng, 200)
    texts = [
        None,
        "",
        " \t\n",
        "x " * 500,
        "a b " * 90,
        base,
        base,
        "  é" * 40,
        generate_text(rng, 150_000) + " " + passage,
    ]
    texts += [
        f"{generate_text(rng, rng.randrange(30))}\n{passage}\t{generate_text(rng, 9)}"
        for _ in range(90)
    ]
    texts += [make_near_duplicate(rng, base, 4) for _ in range(10)] + [
        generate_text(rng, 80, vocabulary=3) for _ in range(20)
    ]
    texts_by_id = dict(enumerate(texts, start=-3))
    rows = [*texts_by_id.items(), (2, base), (2, " "), (None, base)]
    docs_df = spark.createDataFrame(rows, DOCS_SCHEMA)
    docs_df = docs_df.withColumns(
        {"start": docs_df.doc_id, "repeats": docs_df.text, "n_words": docs_df.text}
    )

    deduped_rows = remove_repeats(docs_df, min_words=8, group_suffixes=40).collect()
    actual = {
        row.doc_id: (
            row.n_words,
            row.n_removed,
            " ".join(split_on_whitespace(row.text)),
        )
        for row in deduped_rows
    }
    assert len(deduped_rows) == len(texts_by_id) and actual == brute_force_dedup(
        texts_by_id, 8
    )
    assert all(
        row.text == texts_by_id[row.doc_id]
        for row in deduped_rows
        if row.n_removed == 0
    )


def test_reports_maximal_repeat_once_with_its_source(spark):
    passage = " ".join(f"w{index}" for index in range(57))
    docs_df = spark.createDataFrame(
        [(1, f"a b {passage} c"), (2, f"d {passage} e f")], DOCS_SCHEMA
    )
    assert [tuple(row) for row in maximal_repeats(docs_df).collect()] == [
        (2, 1, 57, 1, 2)
    ]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeats(spark.createDataFrame([], DOCS_SCHEMA)).collect() == []
