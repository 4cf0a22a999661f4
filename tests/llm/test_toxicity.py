import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit, when

from tests.llm.corpora import generate_text
from wearline.llm.arrays import case_folding_table
from wearline.llm.toxicity import (
    classify_documents,
    drop_toxic,
    fit_classifier,
    hash_words,
    calibrate_language_thresholds,
    toxicity_scores,
)

DOCS_SCHEMA = "doc_id long, text string, lang string"
LABELS_SCHEMA = "doc_id long, toxic int"
# Made-up insults for the tests.
TOXIC_WORDS = ["zorgface", "blimwit", "quaxling", "vexnoddle"]


@pytest.fixture(scope="module")
def fitted(spark):
    rng = random.Random(3)
    labels = [(doc_id, int(doc_id % 6 == 0)) for doc_id in range(900)]
    rows = [
        (
            i,
            f"{generate_text(rng, 30)} {rng.choice(TOXIC_WORDS) * toxic} {generate_text(rng, 30)}",
            "en",
        )
        for i, toxic in labels
    ]
    labels += [(None, 1), (1, None), (2, 7), (6, 0), (5000, 1)]
    docs_df = spark.createDataFrame([*rows, rows[0], (7, None, None)], DOCS_SCHEMA)
    return docs_df, *fit_classifier(
        docs_df, spark.createDataFrame(labels, LABELS_SCHEMA), sample_docs=100
    )


def test_classifies_held_out_documents_without_label_leakage(
    spark, sample_dir, tmp_path
):
    labels_df = spark.read.parquet(f"{sample_dir}/labels.parquet")
    rows = (
        toxicity_scores(spark, sample_dir).join(labels_df, "doc_id", "left").collect()
    )
    assert len(rows) == 1000 and all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in rows
    )
    held_out = [row for row in rows if row.held_out and row.toxic is not None]
    for label, min_recall in ((0, 0.95), (1, 0.6)):
        assert (
            np.mean([row.predicted == label for row in held_out if row.toxic == label])
            >= min_recall
        )

    is_held_out = col("doc_id").isin([row.doc_id for row in held_out])
    toxic = col("toxic")
    flipped_labels_df = labels_df.withColumn(
        "toxic", when(is_held_out, 1 - toxic).otherwise(toxic)
    )
    flipped_labels_df.write.parquet(f"{tmp_path}/labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{sample_dir}/documents.parquet")
    rescored_df = toxicity_scores(spark, str(tmp_path)).select("doc_id", "score")
    assert dict(rescored_df.collect()) == {row.doc_id: row.score for row in rows}


def test_score_matches_reference_forward_pass(fitted):
    model = fitted[1]
    texts = ["ta ne zorgface ro", "ta", "", generate_text(random.Random(5), 40)]
    expected = []
    for text in texts:
        buckets = model.slots(hash_words(pa.array([text]), case_folding_table())[0])
        embeddings = [
            sum(model.embeddings[bucket] for bucket in word_buckets)
            for word_buckets in buckets.T
        ]
        filters = [
            kernel[:, index]
            for kernel in model.kernels
            for index in range(kernel.shape[1])
        ]
        logit = model.output_bias[0]
        for weights, bias, out_weight in zip(
            filters, model.filter_bias, model.output_weights
        ):
            starts = range(len(embeddings) - len(weights) + 1)
            logit += out_weight * max(
                max(sum(map(np.dot, weights, embeddings[start:])) for start in starts)
                + bias,
                0,
            )
        expected.append(1 / (1 + np.exp(-logit)))
    assert model.score(pa.array(texts), case_folding_table()) == pytest.approx(
        expected, abs=1e-5
    )


def test_classifies_documents_outside_training_sample_correctly(fitted):
    docs_df, model, calibration_df = fitted
    rows = (
        classify_documents(docs_df, model, calibration_df)
        .join(calibration_df, "doc_id")
        .collect()
    )
    assert len(rows) >= 700 and all(row.rejected == bool(row.toxic) for row in rows)


def test_score_is_independent_of_other_texts_in_batch(fitted):
    model = fitted[1]
    texts = pa.array(["ta zorgface", "", "blimwit", None, "ne ro"])
    unbatched = [
        model.score(texts[index : index + 1], case_folding_table())[0]
        for index in range(len(texts))
    ]
    assert (
        np.allclose(model.score(texts, case_folding_table()), unbatched)
        and unbatched[1] == unbatched[3] < 0.5
    )


def test_classifies_edge_case_rows_on_full_text(spark, fitted):
    long_text = generate_text(random.Random(4), 200_000)
    clean = [
        (-1, None, None),
        (-2, "", "xx"),
        (None, "ta ne", "en"),
        (-3, long_text, "en"),
        *[(-4, "ta", "en")] * 2,
    ]
    toxic = [
        (-5, f"{long_text} QUAXLING!", "en"),
        (None, "ta blimwit", None),
        (-4, "zorgface", "en"),
    ]
    docs_df = spark.createDataFrame(clean + toxic, DOCS_SCHEMA).withColumns(
        {"score": lit("x"), "row_hash": lit(1)}
    )
    actual = drop_toxic(docs_df, *fitted[1:]).collect()
    assert sorted(map(tuple, actual), key=str) == sorted(
        [(*row, "x", 1) for row in clean], key=str
    )


def test_per_language_thresholds_separate_classes(spark):
    examples = [
        ("en", 0.1, 0),
        ("en", 0.9, 1),
        ("de", 0.05, 0),
        ("de", 0.305, 1),
        ("fr", 0.705, 0),
        ("fr", 1.0, 1),
    ]
    scored_df = spark.createDataFrame(
        examples * 10 + [("es", 0.2, 1)], "lang string, score double, toxic int"
    )
    assert dict(calibrate_language_thresholds(scored_df).collect()) == {
        "en": 0.5,
        "de": 0.3,
        "fr": 0.71,
    }


def test_empty_labels_reject_nothing_and_empty_input_returns_no_rows(spark):
    docs_df = spark.createDataFrame([(1, "zorgface", "en")], DOCS_SCHEMA)
    untrained = fit_classifier(docs_df, spark.createDataFrame([], LABELS_SCHEMA))
    assert drop_toxic(docs_df, *untrained).count() == 1
    assert classify_documents(docs_df.limit(0), *untrained).collect() == []


def test_full_model_is_collected_to_driver_in_small_chunks(spark, monkeypatch):
    rows = [
        (doc_id, f"some words {TOXIC_WORDS[0] * (doc_id % 2)}", "en")
        for doc_id in range(60)
    ]
    docs_df = spark.createDataFrame(rows, DOCS_SCHEMA)
    labels_df = spark.createDataFrame(
        [(doc_id, doc_id % 2) for doc_id in range(60)], LABELS_SCHEMA
    )
    collected_values = []
    original_collect = type(docs_df).collect
    original_to_arrow = type(docs_df).toArrow

    def spy_collect(df):
        result = original_collect(df)
        collected_values.extend(value for row in result for value in row)
        return result

    def spy_to_arrow(df):
        result = original_to_arrow(df)
        collected_values.extend(
            value for column in result.columns for value in column.to_pylist()
        )
        return result

    monkeypatch.setattr(type(docs_df), "collect", spy_collect)
    monkeypatch.setattr(type(docs_df), "toArrow", spy_to_arrow)
    model, _ = fit_classifier(docs_df, labels_df)
    chunk_sizes = [
        len(value) for value in collected_values if isinstance(value, bytes | bytearray)
    ]
    assert sum(chunk_sizes) > model.embeddings.nbytes and max(chunk_sizes) < 100_000
    clean_score, toxic_score = model.score(
        pa.array([text for _, text, _ in rows[:2]]), case_folding_table()
    )
    assert clean_score < 0.5 < toxic_score
