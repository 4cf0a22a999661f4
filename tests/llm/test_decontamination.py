import random
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from tests.llm.corpora import DOCS_SCHEMA, generate_text
from tests.support import session_settings
from wearline.llm import decontamination
from wearline.llm.arrays import case_folding_table
from wearline.llm.decontamination import (
    MatchRules,
    PassageIndex,
    benchmark_contamination,
    drop_contaminated,
    leaked_items,
)

ITEMS_SCHEMA = "item_id long, text string"


def normalize_text(text: str) -> str:
    return re.sub(r"[\W_]+", " ", text.lower())


def min_edit_distances(item: str, text: str) -> Iterator[tuple[int, int]]:
    """Yield each `item` substring length with its minimum edit distance to a `text` substring, using full DP matrices."""
    mismatches = np.array(list(item))[:, None] != np.array(list(text))
    offsets = np.arange(len(text) + 1, dtype=np.int16)
    costs = np.zeros((len(item) + 1, len(text) + 1), np.int16)
    for length in range(1, len(item) + 1):
        next_costs = costs[:-1] + 1
        next_costs[:, 1:] = np.minimum(
            next_costs[:, 1:], costs[:-1, :-1] + mismatches[length - 1 :]
        )
        costs = np.minimum.accumulate(next_costs - offsets, axis=1) + offsets
        yield length, int(costs.min())


def brute_force_leaks(
    text: str, items: list[str], rules: MatchRules
) -> list[tuple[int, int]]:
    leaks = []
    for item_id, item in enumerate(normalize_text(item).strip() for item in items):
        min_length = max(min(len(item), rules.passage_chars), rules.min_chars)
        match_distances = [
            edits
            for length, edits in min_edit_distances(item, normalize_text(text + " "))
            if length >= min_length and 100 * edits <= rules.error_percent * length
        ]
        if match_distances:
            leaks.append((item_id, min(match_distances)))
    return leaks


@pytest.mark.parametrize("hits_at_once", [1 << 20, 200])
def test_passage_index_matches_brute_force_alignment(monkeypatch, hits_at_once):
    monkeypatch.setattr(decontamination, "HITS_AT_ONCE", hits_at_once)
    rng, rules = random.Random(5), MatchRules()
    items = [generate_text(rng, n_words) for n_words in (2, 6, 12, 20, 45)] + [
        "ab" * 50
    ]
    texts = ["ab" * 400]
    for _ in range(120):
        # Deliberately corrupted copies, both above and below the edit distance threshold.
        chars = list(rng.choice(items))
        for _ in range(rng.randrange(len(chars) // 6 + 1)):
            position = rng.randrange(len(chars))
            chars[position : position + rng.randrange(2)] = rng.choice(["", "z"])
        texts.append(
            generate_text(rng, rng.randrange(3))
            + "".join(chars)
            + generate_text(rng, rng.randrange(3))
        )

    actual = PassageIndex(list(range(len(items))), pa.array(items), rules).leaks(
        pa.array(texts), case_folding_table()
    )
    expected = [brute_force_leaks(text, items, rules) for text in texts]
    assert [
        [(leak["item_id"], leak["edits"]) for leak in leaks]
        for leaks in actual.to_pylist()
    ] == expected
    assert 30 < sum(map(bool, expected)) < 100


def test_detects_excerpt_at_any_item_offset():
    item = generate_text(random.Random(7), 60)
    excerpts = [item[start : start + 96] for start in range(len(item) - 95)]
    actual = PassageIndex([1], pa.array([item]), MatchRules()).leaks(
        pa.array(excerpts), case_folding_table()
    )
    assert [[leak["edits"] for leak in leaks] for leaks in actual.to_pylist()] == [
        [0]
    ] * len(excerpts)


def test_detects_short_excerpts_and_word_substitutions():
    # A synthetic question, with deliberately altered copies.
    item = "Which river flows through the old capital before it reaches the northern sea in early spring"
    leaks = [
        item.replace("before it", "until the"),
        item.replace("through", "beyond").replace("reaches", "joins"),
    ]
    leaks += [item[:50], item[20:70]]
    texts = pa.array(
        [
            *leaks,
            item[:40],
            "The old capital lies by the northern sea, and a river flows through it",
        ]
    )
    actual = PassageIndex([1], pa.array([item]), MatchRules()).leaks(
        texts, case_folding_table()
    )
    assert [len(matches) for matches in actual.to_pylist()] == [1, 1, 1, 1, 0, 0]


def test_flags_sample_documents_iff_they_contain_benchmark_item(spark, sample_dir):
    items = pq.read_table(f"{sample_dir}/benchmark.parquet")["text"].to_pylist()
    docs = pq.read_table(f"{sample_dir}/documents.parquet").to_pylist()
    flags = {
        row.doc_id: row.contaminated
        for row in benchmark_contamination(spark, sample_dir).collect()
    }
    assert flags == {
        doc["doc_id"]: any(item in doc["text"] for item in items) for doc in docs
    } and any(flags.values())


def test_handles_edge_case_rows_with_multiple_benchmark_indexes(spark):
    rng = random.Random(6)
    item_a = generate_text(rng, 12)
    item_b = generate_text(rng, 40)
    filler = generate_text(rng, 150_000) + " 😀 "
    items = [
        (1, item_a),
        (1, item_a),
        (None, item_b),
        (3, None),
        (4, ""),
        (5, "Yes"),
        (6, "." * 99),
    ]
    texts = [
        None,
        "",
        "Yes",
        filler + item_a,
        item_b.upper().replace(" ", ",\n  "),
        item_a[:30],
        item_a[30:60],
    ]
    texts.append(item_a[30:])
    docs = spark.createDataFrame(
        [*enumerate(texts), (2, "Yes"), (None, item_a)], DOCS_SCHEMA
    )
    docs = docs.withColumn("leaks", lit(0))
    benchmark = spark.createDataFrame(items, ITEMS_SCHEMA)

    leaks = dict(
        docs.select("doc_id", leaked_items(benchmark, index_chars=150)).collect()
    )
    assert [tuple(leak) for leak in leaks[3]] == [
        (1, len(filler), len(filler + item_a), 0)
    ]
    assert [(leak.item_id, leak.edits) for leak in leaks[4]] == [(None, 0)]
    assert [leak.item_id for leak in leaks[7]] == [1]
    clean_df = drop_contaminated(docs, benchmark)
    assert clean_df.columns == docs.columns and sorted(
        row.doc_id for row in clean_df.collect()
    ) == [0, 1, 2, 2, 5, 6]


def test_reports_whole_word_matches_of_short_items_separately(spark, tmp_path):
    items = [
        (1, "Who wrote Emma?"),
        (2, "yes"),
        (3, "YES!"),
        (4, "?!"),
        (None, "who knows"),
    ]
    texts = [
        "who wrote\nemma",
        "Eyes. Who wrote Emmanuel?",
        "Who wrote",
        "Emma? Yes, yes. Who knows",
        None,
    ]
    spark.createDataFrame(items, ITEMS_SCHEMA).write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    spark.createDataFrame(enumerate(texts), DOCS_SCHEMA).coalesce(1).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    report = sorted(benchmark_contamination(spark, str(tmp_path)).collect())
    assert [row.short_items for row in report] == [[1], [], [], [None, 2, 3], []]
    assert not any(row.contaminated for row in report)


def test_builds_benchmark_index_only_on_executors(spark, monkeypatch):
    rng = random.Random(8)
    benchmark = spark.createDataFrame(
        [(item_id, generate_text(rng, 30)) for item_id in range(6)], ITEMS_SCHEMA
    ).coalesce(1)
    # Tasks get a copy of the list, so it records only the indexes built on the driver.
    driver_builds = []
    original_init = PassageIndex.__init__
    monkeypatch.setattr(
        PassageIndex,
        "__init__",
        lambda *args: driver_builds.append(original_init(*args)),
    )
    actual = benchmark.select(
        "item_id", leaked_items(benchmark, index_chars=300)["item_id"]
    ).collect()
    assert (
        dict(actual) == {item_id: [item_id] for item_id in range(6)}
        and not driver_builds
    )


def test_handles_empty_tables(spark):
    docs = spark.createDataFrame(
        [(1, "a text that is long enough to be an item")], DOCS_SCHEMA
    )
    assert drop_contaminated(docs, spark.createDataFrame([], ITEMS_SCHEMA)).count() == 1
    assert (
        drop_contaminated(
            docs, spark.createDataFrame([(1, "?" * 50)], ITEMS_SCHEMA)
        ).count()
        == 1
    )
    assert drop_contaminated(docs.limit(0), docs.toDF("item_id", "text")).count() == 0


def test_collects_small_benchmark_in_few_jobs_regardless_of_partition_count(spark):
    rng, sc = random.Random(21), spark.sparkContext
    items = [(item_id, generate_text(rng, 40)) for item_id in range(5)]
    settings = {
        "spark.sql.shuffle.partitions": "60",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    sc.setLocalProperty("spark.jobGroup.id", "benchmark")
    try:
        with session_settings(spark, settings):
            leaks = leaked_items(spark.createDataFrame(items, ITEMS_SCHEMA))
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert 0 < len(sc.statusTracker().getJobIdsForGroup("benchmark")) <= 8
    actual = spark.createDataFrame(items, "doc_id long, text string").select(
        "doc_id", leaks["item_id"]
    )
    assert dict(actual.collect()) == {item_id: [item_id] for item_id, _ in items}
