import random
import re
from collections import Counter
from itertools import combinations

import pyarrow.parquet as pq

from tests.llm.corpora import (
    DOCS_SCHEMA,
    make_near_duplicate,
    generate_text,
    reference_connected_components,
)
from wearline.llm.distributed import connected_components
from wearline.llm.jaccard import jaccard_components, ngram_jaccard_join


def brute_force_components(
    texts: dict[int, str | None],
) -> dict[int, tuple[int, int, int]]:
    shingles = {}
    for doc_id, text in texts.items():
        words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
        shingles[doc_id] = {
            tuple(words[start : start + 5])
            for start in range(max(len(words) - 4, min(len(words), 1)))
        }
    edges = [
        (a, b)
        for a, b in combinations(shingles, 2)
        if (overlap := len(shingles[a] & shingles[b]))
        and 100 * overlap >= 80 * (len(shingles[a]) + len(shingles[b]) - overlap)
    ]
    degree = Counter(node for edge in edges for node in edge)
    component = reference_connected_components(shingles, edges)
    return {
        doc_id: (len(shingles[doc_id]), component[doc_id], degree[doc_id])
        for doc_id in shingles
    }


def test_sample_documents_match_brute_force(spark, sample_dir):
    table = pq.read_table(f"{sample_dir}/documents.parquet").to_pydict()
    actual = {
        row.doc_id: tuple(row[1:])
        for row in ngram_jaccard_join(spark, sample_dir).collect()
    }
    assert actual == brute_force_components(dict(zip(table["doc_id"], table["text"])))


def test_tiled_groups_chains_and_edge_case_rows_match_brute_force(spark):
    rng = random.Random(2)
    base = generate_text(rng, 150)
    long_text = generate_text(rng, 120_000)
    chain_words = [f"r{index}" for index in range(400)]
    texts = [
        None,
        None,
        "",
        " \n",
        "One",
        "oNE ",
        "É",
        "é",
        "a b c d",
        "a b c d e",
        "x " * 99,
        "x " * 5,
        base,
        base,
    ]
    texts += [long_text, make_near_duplicate(rng, long_text, 50)]
    texts += [make_near_duplicate(rng, base, rng.randrange(1, 5)) for _ in range(60)]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 8)]
    # A Jaccard similarity of 8/10 shingles is exactly at the threshold; 8/11 is below it.
    texts += [
        " ".join(f"{letter}{index}" for index in range(size))
        for letter, size in zip("ppqq", (12, 14, 12, 15))
    ]
    texts_by_id = dict(zip(rng.sample(range(-50, 500), len(texts)), texts))
    duplicate_id = next(doc_id for doc_id, text in texts_by_id.items() if text == base)
    docs = spark.createDataFrame(
        [
            *texts_by_id.items(),
            (duplicate_id, base),
            (duplicate_id, " a"),
            (None, base),
        ],
        DOCS_SCHEMA,
    )
    docs = docs.withColumns({"size": docs.text, "component_id": docs.text})

    actual = jaccard_components(docs, tile_rows=7).collect()
    assert len(actual) == len(texts_by_id) and {
        row.doc_id: tuple(row[1:]) for row in actual
    } == brute_force_components(texts_by_id)


def test_counts_large_near_duplicate_cluster_without_pairwise_comparison(
    spark, monkeypatch
):
    # Make any tile multiplication fail.
    monkeypatch.setattr("wearline.llm.jaccard._linked_pairs", None)
    base = " ".join(f"w{index}" for index in range(60))
    docs = spark.createDataFrame(
        [(doc_id, f"{base} own{doc_id}") for doc_id in range(3000)], DOCS_SCHEMA
    )
    assert {row[1:] for row in jaccard_components(docs).collect()} == {(57, 0, 2999)}


def test_empty_input_returns_no_rows(spark):
    assert jaccard_components(spark.createDataFrame([], DOCS_SCHEMA)).collect() == []


def test_connected_components_on_graph_too_large_for_one_task(spark):
    edges = (
        [(node, node + 1) for node in range(120)]
        + [(900, leaf) for leaf in range(500, 600)]
        + [(-2, -7)]
    )
    actual = connected_components(
        spark.createDataFrame(edges, "left long, right long"), edges_per_task=40
    )
    assert dict(actual.collect()) == reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
