import pyarrow.parquet as pq
from pyspark.sql.functions import lit

import corpus_pipeline

STAGE_NAMES = [name for name, _ in corpus_pipeline.STAGES]


def test_each_stage_drops_expected_rows_and_preserves_edge_cases(
    spark, sample_dir, tmp_path
):
    docs_df = spark.read.parquet(f"{sample_dir}/documents.parquet")
    long_text = " ".join(f"w{index}" for index in range(200_000))
    edge_cases = [
        (-1, None),
        (-2, ""),
        (None, "no id"),
        (None, "no id"),
        (-3, long_text),
        (-4, "twice"),
        (-4, "twice"),
    ]
    colliding_cols = {
        name: lit(name)
        for name in (
            "row",
            "copy",
            "score",
            "row_hash",
            "component_id",
            "leaks",
            "words",
        )
    }
    docs_df = docs_df.union(
        spark.createDataFrame(
            [(*row, None, None, None) for row in edge_cases], docs_df.schema
        )
    )
    docs_df.withColumns(colliding_cols).write.parquet(f"{tmp_path}/documents.parquet")
    for table in ("labels", "benchmark"):
        (tmp_path / f"{table}.parquet").symlink_to(f"{sample_dir}/{table}.parquet")

    shards_df = corpus_pipeline.run(spark, str(tmp_path), str(tmp_path))
    assert shards_df.columns == [*docs_df.columns, *colliding_cols, "shard", "slot"]
    tables = [
        pq.read_table(tmp_path / name).to_pylist()
        for name in ("documents.parquet", *STAGE_NAMES)
    ]
    raw, non_toxic, deduplicated, decontaminated, mixed, sharded = tables
    for before, after in zip(tables, tables[1:-1]):
        assert {tuple(row.items()) for row in after} < {
            tuple(row.items()) for row in before
        }

    labels = {
        row["doc_id"]: row["toxic"]
        for row in pq.read_table(tmp_path / "labels.parquet").to_pylist()
    }
    before, after = (
        [labels.get(row["doc_id"]) for row in table] for table in (raw, non_toxic)
    )
    assert after.count(1) <= 0.15 * before.count(1) and after.count(
        0
    ) >= 0.98 * before.count(0)

    texts = [row["text"] for row in deduplicated if row["doc_id"] is not None]
    benchmark_items = pq.read_table(tmp_path / "benchmark.parquet")["text"].to_pylist()
    contaminated = [
        row
        for row in deduplicated
        if any(item in (row["text"] or "") for item in benchmark_items)
    ]
    assert len(texts) == len(set(texts)) and len(decontaminated) == len(
        deduplicated
    ) - len(contaminated)
    assert sorted(
        row["doc_id"] or 0 for row in decontaminated if row["source"] is None
    ) == [-4, -3, -2, -1, 0, 0]
    assert len(sharded) == len(mixed) and {row["shard"] for row in sharded} == set(
        range(24)
    )


def test_empty_corpus_returns_no_shards(spark, sample_dir, tmp_path):
    for table in ("documents", "labels", "benchmark"):
        pq.write_table(
            pq.read_table(f"{sample_dir}/{table}.parquet").slice(0, 0),
            tmp_path / f"{table}.parquet",
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
