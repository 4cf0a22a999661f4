"""Score documents for toxicity with a small convolutional classifier and calibrate thresholds per language.

The network follows Kim (2014): word embeddings, convolutions over one, two and three words, global
max pooling, and a logistic output. Each word's embedding is the sum of hashed embeddings for the word
and its prefixes, so inflected forms share parameters.

A single task trains the model with numpy on a bounded sample of labelled texts. Spark then scores every
document and selects each language's threshold using all labelled documents outside the training sample.
"""

import pickle
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    crc32,
    desc,
    explode,
    floor,
    least,
    lit,
    make_valid_utf8,
    max_by,
    octet_length,
    pmod,
    sequence,
    struct,
    try_divide,
    xxhash64,
)

from wearline.llm.arrays import (
    code_points,
    case_folding_table,
    hash_spans,
    counts_to_offsets,
    concat_ranges,
    split_words,
    text_chunks,
)
from wearline.llm.distributed import checkpoint_and_release_shuffle
from wearline.schema import SEED

# Per-class limits on the training sample, in documents and in bytes of text.
SAMPLE_DOCS = 2000
SAMPLE_BYTES = 8 << 20
# Hold out one in ten labelled documents from sampling, so even a small corpus has calibration data.
CALIBRATION_FOLDS = 10

EMBEDDING_SLOTS = 1 << 17
STEM_LENGTHS = (4, 6)
# A word or stem must appear in at least this many sampled documents to get an embedding.
MIN_DOC_FREQUENCY = 3
EMBEDDING_DIM = 8
KERNEL_WIDTHS = (1, 2, 3)
NUM_FILTERS = 8
EVIDENCE_STEPS = 6
EPOCHS = 3
MIN_STEPS = 120
BATCH_SIZE = 32
LEARNING_RATE = 0.02
EMBEDDING_LEARNING_RATE = 0.05
# Collect the fitted model to the driver in small chunks from several tasks. A single large value would
# be copied many times in transit, growing the driver's heap by far more than the model's size.
PIECE_BYTES = 64 << 10
PIECE_TASKS = 24

# Thresholds are multiples of 0.01. A language needs MIN_EXAMPLES of each class to get its own threshold.
THRESHOLD_STEPS = 100
MIN_EXAMPLES = 10
DEFAULT_THRESHOLD = 0.5
MAX_BROADCAST_LANGUAGES = 100_000


def hash_words(
    texts: pa.Array, casefold_table: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a hash matrix (one row for words and one per stem length) and each text's offset into it.

    Each text is zero-padded so that filters never span two texts and empty texts still have a position.
    """
    codes, text_offsets = code_points(texts)
    letters = casefold_table[codes].astype(np.uint16)
    words = split_words(letters, text_offsets)
    n_words = np.diff(words.offsets)
    offsets = counts_to_offsets(n_words + max(KERNEL_WIDTHS))
    hashes = np.zeros((1 + len(STEM_LENGTHS), offsets[-1]), np.uint64)
    positions = concat_ranges(offsets[:-1], n_words)
    hashes[0, positions] = hash_spans(
        letters.view(np.uint8), 2 * words.starts, 2 * words.ends
    )
    for row, stem_length in zip(hashes[1:], STEM_LENGTHS):
        long_word_indices = np.flatnonzero(words.ends - words.starts > stem_length)
        starts = words.starts[long_word_indices]
        row[positions[long_word_indices]] = ~hash_spans(
            letters.view(np.uint8), 2 * starts, 2 * (starts + stem_length)
        )
    return hashes, offsets


@dataclass
class Classifier:
    """Convolutional text classifier. Each embedding slot is tagged with its full hash, so an unseen word
    cannot collide with a toxic word's embedding. Unknown hashes map to slot 0, which is always zero.
    """

    tags: np.ndarray
    embeddings: np.ndarray
    kernels: list[np.ndarray]
    filter_bias: np.ndarray
    output_weights: np.ndarray
    output_bias: np.ndarray

    def slots(self, hashes: np.ndarray) -> np.ndarray:
        slots = (hashes & np.uint64(EMBEDDING_SLOTS - 1)).astype(np.int32)
        return slots * (self.tags.take(slots) == hashes)

    def convolve(
        self, slots: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the word embeddings and each filter's feature map, indexed by window start position."""
        embedded = self.embeddings.take(slots, axis=0).sum(axis=0)
        feature_maps = np.zeros(
            (len(KERNEL_WIDTHS), NUM_FILTERS, len(embedded)), np.float32
        )
        for kernel, feature_map in zip(self.kernels, feature_maps):
            for shift, weights in enumerate(kernel):
                feature_map[:, : len(embedded) - shift] += weights @ embedded[shift:].T
            for offset_from_end in range(1, len(kernel)):
                feature_map[:, offsets[1:] - offset_from_end] = 0
        return embedded, feature_maps.reshape(-1, len(embedded))

    def classify(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's ReLU features and toxicity probability from its max-pooled filter outputs."""
        features = np.maximum(pooled + self.filter_bias, 0)
        logits = (features * self.output_weights).sum(
            axis=1, dtype=np.float64
        ) + self.output_bias
        return features, 0.5 + 0.5 * np.tanh(logits / 2)

    def score(self, texts: pa.Array, casefold_table: np.ndarray) -> np.ndarray:
        hashes, offsets = hash_words(texts, casefold_table)
        _, feature_maps = self.convolve(self.slots(hashes), offsets)
        return self.classify(np.maximum.reduceat(feature_maps, offsets[:-1], axis=1).T)[
            1
        ]


def _initialize_classifier(
    documents: list[np.ndarray], labels: np.ndarray, rng: np.random.Generator
) -> Classifier:
    """Initialize weights randomly, except for one embedding dimension set from each word's evidence of toxicity.

    Max pooling propagates gradients to only a few words per text, so with purely random initialization the
    network would overfit to rare words long before learning the predictive ones (Li et al. 2017).
    """
    doc_hashes = [np.unique(hashes, return_counts=True)[0] for hashes in documents]
    hashes, doc_freqs = np.unique(
        np.concatenate([np.zeros(1, np.uint64), *doc_hashes]), return_counts=True
    )
    toxic_doc_word_ids = [
        np.searchsorted(hashes, doc_hashes[index]) for index in np.flatnonzero(labels)
    ]
    word_ids = np.concatenate([np.empty(0, np.int64), *toxic_doc_word_ids])
    doc_indices = np.repeat(
        np.arange(len(toxic_doc_word_ids)),
        np.array(list(map(len, toxic_doc_word_ids)), np.int64),
    )

    # Evidence is the probability that a word alone makes a text toxic, estimated with a few EM steps on a
    # noisy-OR model. Words that only co-occur with toxic words are explained away.
    evidence = (np.bincount(word_ids, minlength=len(hashes)) / (doc_freqs + 2)) ** 2 * (
        doc_freqs >= MIN_DOC_FREQUENCY
    )
    for _ in range(EVIDENCE_STEPS):
        toxic_probs = (
            -np.expm1(np.bincount(doc_indices, np.log1p(-evidence[word_ids]))) + 1e-3
        )
        evidence = np.bincount(
            word_ids, evidence[word_ids] / toxic_probs[doc_indices], len(hashes)
        ) / (doc_freqs + 2)

    # Resolve slot collisions by highest evidence, then by highest document frequency.
    ranked = np.lexsort((-doc_freqs, -evidence))
    ranked = ranked[
        (doc_freqs[ranked] >= MIN_DOC_FREQUENCY)
        & (hashes[ranked] % EMBEDDING_SLOTS != 0)
    ]
    slots, first_indices = np.unique(
        hashes[ranked] % EMBEDDING_SLOTS, return_index=True
    )
    tags = np.zeros(EMBEDDING_SLOTS, np.uint64)
    embeddings = np.zeros((EMBEDDING_SLOTS, EMBEDDING_DIM), np.float32)
    tags[slots] = hashes[ranked[first_indices]]
    embeddings[slots] = rng.normal(0, 0.02, (len(slots), EMBEDDING_DIM))
    embeddings[slots, 0] = 4 * evidence[ranked[first_indices]]

    kernels = [
        rng.normal(0, 0.1, (width, NUM_FILTERS, EMBEDDING_DIM)).astype(np.float32)
        for width in KERNEL_WIDTHS
    ]
    for kernel in kernels:
        kernel[:, :, 0] += 1 / len(kernel)
    filter_bias = np.tile(
        -np.linspace(0, 2, NUM_FILTERS, dtype=np.float32), len(KERNEL_WIDTHS)
    )
    output_bias = np.array(
        [np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 1))]
    )
    return Classifier(
        tags, embeddings, kernels, filter_bias, np.zeros_like(filter_bias), output_bias
    )


def _train(
    texts: pa.Array, labels: np.ndarray, weights: np.ndarray, seed: int
) -> Classifier:
    """Minimize weighted cross-entropy, using Adam for the layers and SGD for the embeddings."""
    rng, casefold_table, documents = (
        np.random.default_rng(seed),
        case_folding_table(),
        [],
    )
    for chunk in text_chunks(texts):
        hashes, offsets = hash_words(texts[chunk], casefold_table)
        documents += np.split(hashes, offsets[1:-1], axis=1)
    model = _initialize_classifier(documents, labels, rng)
    if labels.all() or not labels.any():
        return model

    documents = [model.slots(hashes) for hashes in documents]
    params = [
        *model.kernels,
        model.filter_bias,
        model.output_weights,
        model.output_bias,
    ]
    moments = [np.zeros((2, *param.shape)) for param in params]
    n_steps = max(MIN_STEPS, EPOCHS * len(documents) // BATCH_SIZE)
    for step in range(1, n_steps + 1):
        batch = rng.integers(len(documents), size=BATCH_SIZE)
        slots = np.hstack([documents[index] for index in batch])
        offsets = counts_to_offsets([documents[index].shape[1] for index in batch])
        embedded, feature_maps = model.convolve(slots, offsets)
        pool_indices = offsets[:-1, None] + [
            doc_maps.argmax(axis=1)
            for doc_maps in np.split(feature_maps, offsets[1:-1], axis=1)
        ]
        features, scores = model.classify(
            np.take_along_axis(feature_maps.T, pool_indices, axis=0)
        )

        errors = (scores - labels[batch]) * weights[batch]
        pooled_grads = errors[:, None] * model.output_weights * (features > 0)
        gradients = []
        for kernel, window_starts, pooled_grad in zip(
            model.kernels,
            np.hsplit(pool_indices, len(KERNEL_WIDTHS)),
            np.hsplit(pooled_grads, len(KERNEL_WIDTHS)),
        ):
            word_indices = window_starts + np.arange(len(kernel))[:, None, None]
            gradients.append(
                np.einsum("bf,wbfd->wfd", pooled_grad, embedded[word_indices])
            )
            embedding_update = -EMBEDDING_LEARNING_RATE * np.einsum(
                "bf,wfd->wbfd", pooled_grad, kernel
            ).astype(np.float32)
            for row in slots:
                np.add.at(model.embeddings, row[word_indices], embedding_update)
        model.embeddings[0] = 0

        gradients += [
            pooled_grads.sum(axis=0),
            errors @ features,
            errors.sum(keepdims=True),
        ]
        learning_rate = (
            LEARNING_RATE
            * min(1, 2 * (1 - step / n_steps))
            * np.sqrt(1 - 0.99**step)
            / (1 - 0.9**step)
        )
        for param, gradient, (first_moment, second_moment) in zip(
            params, gradients, moments
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            param -= learning_rate * first_moment / (np.sqrt(second_moment) + 1e-8)
    return model


def fit_classifier(
    docs: DataFrame,
    labels: DataFrame,
    sample_docs: int = SAMPLE_DOCS,
    sample_bytes: int = SAMPLE_BYTES,
    seed: int = SEED,
) -> tuple[Classifier, DataFrame]:
    """Fit a classifier on a seeded sample of `labels` (`doc_id`, `toxic`) and return it with the held-out labels.

    Each class contributes at most `sample_docs` untruncated texts and `sample_bytes` bytes, reweighted to its
    original proportion. Labels other than 0 and 1 are ignored, and conflicting labels resolve to 1. With only
    one class, the classifier always predicts that class; with no labels, it predicts 0.
    """
    labels = checkpoint_and_release_shuffle(
        labels.filter(col("toxic").isin(0, 1))
        .join(docs.select("doc_id"), "doc_id", "left_semi")
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .withColumn("draw", xxhash64("doc_id", lit(seed)))
    )
    eligible = labels.filter(pmod("draw", lit(CALIBRATION_FOLDS)) != 0)
    non_toxic, toxic = (
        eligible.filter(col("toxic") == label).orderBy("draw").limit(sample_docs)
        for label in (0, 1)
    )
    sampled_labels = broadcast(checkpoint_and_release_shuffle(non_toxic.union(toxic)))

    cumulative_bytes = F.sum(octet_length("text")).over(
        Window.partitionBy("toxic").orderBy("draw")
    )
    sample = (
        docs.select("doc_id", "text")
        .join(sampled_labels, "doc_id")
        .groupBy("toxic", "draw")
        .agg(coalesce(make_valid_utf8(F.max("text")), lit("")).alias("text"))
        .filter(octet_length("text") <= sample_bytes)
        .withColumn("bytes_so_far", cumulative_bytes)
        .filter(col("bytes_so_far") <= sample_bytes)
    )
    class_sizes = np.array(
        labels.agg(count_if(col("toxic") == 0), count_if(col("toxic") == 1)).first()
    )

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if batch_list := list(batches):
            rows = pa.concat_batches(batch_list).sort_by("draw")
            classes = rows["toxic"].to_numpy().astype(np.int64)
            weights = (
                class_sizes[classes]
                / np.bincount(classes)[classes]
                * len(classes)
                / class_sizes.sum()
            )
            model_bytes = pickle.dumps(
                vars(_train(rows["text"], classes, weights, seed))
            )
            starts = range(0, len(model_bytes), PIECE_BYTES)
            yield pa.record_batch(
                {
                    "start": list(starts),
                    "piece": [
                        model_bytes[start : start + PIECE_BYTES] for start in starts
                    ],
                }
            )

    model_chunks = (
        sample.repartition(1)
        .mapInArrow(fit, "start long, piece binary")
        .repartition(PIECE_TASKS)
        .toArrow()
    )
    if model_chunks.num_rows:
        model = Classifier(
            **pickle.loads(b"".join(model_chunks.sort_by("start")["piece"].to_pylist()))
        )
    else:
        model = _initialize_classifier(
            [], np.zeros(0, np.int64), np.random.default_rng(seed)
        )
    return model, labels.join(sampled_labels, "doc_id", "left_anti").drop("draw")


def calibrate_language_thresholds(scored: DataFrame) -> DataFrame:
    """Return the `threshold` that maximizes F1 for each language, given rows of `lang`, `score` and `toxic`.

    Ties go to the threshold closest to 0.5. Languages with too few examples are omitted.
    Scores are binned first, so each language reduces to 100 bins regardless of its document count.
    """
    score_bin = least(floor(col("score") * THRESHOLD_STEPS), lit(THRESHOLD_STEPS - 1))
    counts = scored.groupBy("lang", score_bin.alias("step")).agg(
        F.sum("toxic").alias("toxic"), count("*").alias("docs")
    )
    zero_count_bins = (
        counts.select("lang")
        .distinct()
        .select(
            "lang", explode(sequence(lit(1), lit(THRESHOLD_STEPS - 1))), lit(0), lit(0)
        )
    )
    language_window = Window.partitionBy("lang")
    cumulative_window = language_window.orderBy(desc("step"))
    n_toxic = F.sum("toxic").over(language_window)
    n_docs = F.sum("docs").over(language_window)
    f1 = try_divide(
        2 * F.sum("toxic").over(cumulative_window),
        F.sum("docs").over(cumulative_window) + n_toxic,
    )
    tie_breaker = -F.abs(col("step") - DEFAULT_THRESHOLD * THRESHOLD_STEPS)
    return (
        counts.union(zero_count_bins)
        .withColumns({"f1": f1, "examples": least(n_toxic, n_docs - n_toxic)})
        .filter((col("step") > 0) & (col("examples") >= MIN_EXAMPLES))
        .groupBy("lang")
        .agg(
            (max_by("step", struct("f1", tie_breaker, "step")) / THRESHOLD_STEPS).alias(
                "threshold"
            )
        )
    )


def classify_documents(
    docs: DataFrame, model: Classifier, calibration_labels: DataFrame
) -> DataFrame:
    """Score each row of `docs`, returning `doc_id`, `lang`, `text_hash`, `score`, `threshold` and `rejected`.

    The score depends only on the text, which is never truncated; null texts are scored as empty.
    Per-language thresholds come from `calibration_labels`, defaulting to 0.5 for a null language or one with
    too few labels. Duplicate rows and rows with a null id are scored normally; other columns are ignored.
    Empty input gives an empty result.
    """

    # Spark broadcasts the UDF closure, including the model, which has a fixed size of 5 MB.
    @arrow_udf("double")
    def score_toxicity(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        casefold_table = case_folding_table()
        for texts in batches:
            scores = [
                model.score(texts[chunk], casefold_table)
                for chunk in text_chunks(texts)
            ]
            yield pa.array(np.concatenate(scores))

    scores = checkpoint_and_release_shuffle(
        docs.select(
            "doc_id",
            "lang",
            xxhash64("text").alias("text_hash"),
            score_toxicity(make_valid_utf8("text")).alias("score"),
        )
    )
    thresholds = checkpoint_and_release_shuffle(
        calibrate_language_thresholds(scores.join(calibration_labels, "doc_id"))
    )
    if thresholds.count() <= MAX_BROADCAST_LANGUAGES:
        thresholds = broadcast(thresholds)
    return (
        scores.join(thresholds, "lang", "left")
        .fillna({"threshold": DEFAULT_THRESHOLD})
        .select(
            *scores.columns,
            "threshold",
            (col("score") >= col("threshold")).alias("rejected"),
        )
    )


def drop_toxic(
    docs: DataFrame, model: Classifier, calibration_labels: DataFrame
) -> DataFrame:
    """Filter out the rows of `docs` rejected by `classify_documents`, preserving all columns."""
    predictions = classify_documents(docs, model, calibration_labels)
    rejected = predictions.filter(col("rejected")).select(
        xxhash64("doc_id", "lang", "text_hash").alias("row_hash")
    )
    row_hash = xxhash64(docs["doc_id"], docs["lang"], xxhash64(docs["text"]))
    return docs.join(rejected, row_hash == rejected["row_hash"], "left_anti")


def toxicity_scores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score all documents, holding out the labels of 20% of them to evaluate accuracy.

    `predicted` uses the default threshold of 0.5, and `rejected` uses the per-language threshold.
    If `output_dir` is set, also write the result to `toxicity` under it.
    """
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    held_out = crc32(col("doc_id").cast("string").cast("binary")) % 5 == 0

    model, calibration_labels = fit_classifier(docs, labels.filter(~held_out))
    scores = classify_documents(docs, model, calibration_labels).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (col("score") >= DEFAULT_THRESHOLD).cast("int").alias("predicted"),
        "threshold",
        "rejected",
    )
    if output_dir:
        scores.write.mode("overwrite").parquet(f"{output_dir}/toxicity")
    return scores
