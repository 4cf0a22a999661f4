"""Gradient-boosted trees on rolling window statistics, trained with Spark ML and scored inside tasks.

Spark ML supports neither early-stopping patience nor warm starts, so trees are trained in *stages*. Each stage
is a `GBTRegressor` fitted to the residuals of the previous stages and saved in Spark ML's native format.
A published model stores the trees up to the best iteration as a single node array. Scoring traverses that array
in the task that builds the windows, so the 96 features of a window are never shuffled or transferred.
"""

import math
from collections.abc import Sequence

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GBTRegressor
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from wearline.functions.numeric import window_statistics
from wearline.schema import RUL_CAP

ARCHITECTURE = "boosted_trees"
# Values are clipped only to keep their statistics within float32 range.
INPUT_LIMIT = 1e18
# Consecutive windows are nearly identical, so a leaf needs many to generalize beyond one point in one engine's history.
MIN_LEAF_WINDOWS = 20
WINDOWS_PER_PARTITION = 65_536

# A window takes the left branch if its feature is <= the threshold. Both child pointers of a leaf point to itself.
NODE_TYPE = np.dtype(
    [
        ("is_root", "?"),
        ("input", "<i4"),
        ("threshold", "<f8"),
        ("ways", "<i4", 2),
        ("value", "<f8"),
    ]
)


def summarize_windows(windows: np.ndarray) -> np.ndarray:
    """Return a float32 row per normalized window: channel means, standard deviations, last values and deltas."""
    return np.hstack(
        window_statistics(windows.clip(-INPUT_LIMIT, INPUT_LIMIT)), dtype=np.float32
    )


def _find_leaves(
    nodes: np.ndarray, roots: np.ndarray, inputs: np.ndarray
) -> np.ndarray:
    """Return the leaf index for each input row and root. The traversal is vectorized across all given trees."""
    feature_indices, thresholds, children = (
        np.ascontiguousarray(nodes[name]) for name in ("input", "threshold", "ways")
    )
    row_offsets = np.arange(len(inputs))[:, None] * inputs.shape[1]
    previous = None
    current = np.tile(roots, (len(inputs), 1))
    while not np.array_equal(previous, current):
        previous = current
        current = children.take(
            2 * current
            + (
                inputs.take(row_offsets + feature_indices.take(current))
                > thresholds.take(current)
            )
        )
    return current


def estimate(parameters: bytes, inputs: np.ndarray) -> np.ndarray:
    """Predict the remaining useful life (RUL) of each input row, as a single column clipped to 0..125."""
    return estimate_masked(parameters, inputs, [], [])


def estimate_masked(
    parameters: bytes,
    inputs: np.ndarray,
    masks: Sequence[np.ndarray],
    fill_values: Sequence[float],
) -> np.ndarray:
    """Return the `estimate` column plus one column per mask, with the masked features replaced by `fill_values`.

    For each mask, only the trees that split on a masked feature are re-evaluated.
    """
    nodes = np.frombuffer(parameters, NODE_TYPE)
    roots = np.flatnonzero(nodes["is_root"])
    is_split = nodes["ways"][:, 0] != np.arange(len(nodes))
    leaf_values = nodes["value"][_find_leaves(nodes, roots, inputs)]
    predictions = [leaf_values.sum(axis=1)]
    for mask in masks:
        is_affected = np.logical_or.reduceat(mask[nodes["input"]] & is_split, roots)
        masked_values = leaf_values.copy()
        masked_values[:, is_affected] = nodes["value"][
            _find_leaves(
                nodes,
                roots[is_affected],
                np.where(mask, np.float32(fill_values), inputs),
            )
        ]
        predictions.append(masked_values.sum(axis=1))
    return np.column_stack(predictions).clip(0, RUL_CAP)


class Booster:
    """Incremental trainer that tracks one dataset's trees and its training and validation residuals.

    The windows are checkpointed once as float32. Each pass recomputes their residuals from the stages fitted so far.
    """

    def __init__(self, examples: DataFrame, windows: dict[str, int], output_dir: str):
        """`examples` holds each window's `role`, `inputs` and `rul_capped`; `windows` maps each role to its window count."""
        self.folder = output_dir
        self.nodes = np.empty(0, NODE_TYPE)
        self.residuals = {}
        for role, count in windows.items():
            # Spark ML samples rows by position to choose bin edges, so the layout must depend only on these windows.
            self.residuals[role] = (
                examples.filter(col("role") == role)
                .repartition(
                    math.ceil(count / WINDOWS_PER_PARTITION), "unit_nr", "end_cycle"
                )
                .sortWithinPartitions("unit_nr", "end_cycle")
                .select("inputs", "rul_capped")
                .checkpoint()
                .select(
                    array_to_vector("inputs").alias("features"),
                    col("rul_capped").cast("double").alias("label"),
                )
            )

    def input_means(self) -> list[float]:
        """Return the mean of each feature over the training windows."""
        return (
            self.residuals["train"]
            .select(Summarizer.mean(col("features")))
            .first()[0]
            .toArray()
            .tolist()
        )

    def grow(
        self, n_rounds: int, depth: int, shrinkage: float, seed: int
    ) -> list[dict[str, float]]:
        """Fit and save a stage of `n_rounds` trees with squared error loss, and return the metrics after each round."""
        completed_rounds = int(self.nodes["is_root"].sum())
        stage_model = GBTRegressor(
            maxIter=n_rounds,
            maxDepth=depth,
            # Spark's trees are fitted to the gradient of the squared error, which is twice the residual.
            stepSize=shrinkage / 2,
            minInstancesPerNode=MIN_LEAF_WINDOWS,
            # Many sensors carry the same wear signal. Subsampling features per split makes the trees average over them.
            featureSubsetStrategy="sqrt",
            seed=seed + completed_rounds,
        ).fit(self.residuals["train"])
        stage_dir = f"{self.folder}/from_round={completed_rounds + 1:05d}"
        stage_model.save(stage_dir)
        self.nodes = np.concatenate(
            [self.nodes, self._saved_nodes(stage_dir, stage_model.treeWeights)]
        )

        metrics = {}
        for role, residuals_df in self.residuals.items():
            mse, mae = (
                stage_model.evaluateEachIteration(residuals_df, loss)
                for loss in ("squared", "absolute")
            )
            metrics |= {
                f"{role}_loss": mse,
                f"{role}_mae": mae,
                f"{role}_rmse": map(math.sqrt, mse),
            }
            residual = (col("label") - col("prediction")).alias("label")
            self.residuals[role] = stage_model.transform(residuals_df).select(
                "features", residual
            )
        return [
            dict(zip(metrics, values), learning_rate=shrinkage)
            for values in zip(*metrics.values())
        ]

    def _saved_nodes(self, stage_dir: str, tree_weights: list[float]) -> np.ndarray:
        """Load a saved stage's nodes, indexed after the existing ones. Its hyperparameters bound the rows collected."""
        nodes_df = (
            self.residuals["train"]
            .sparkSession.read.parquet(f"{stage_dir}/data")
            .select("treeID", "nodeData.*")
        )
        nodes = []
        for index, node in enumerate(
            sorted(nodes_df.collect(), key=lambda row: row[:2]), start=len(self.nodes)
        ):
            root = index - node.id
            value = node.prediction * tree_weights[node.treeID]
            if node.leftChild < 0:
                nodes.append((index == root, 0, 0.0, (index, index), value))
            else:
                split = node.split.featureIndex, node.split.leftCategoriesOrThreshold[0]
                nodes.append(
                    (
                        index == root,
                        *split,
                        (root + node.leftChild, root + node.rightChild),
                        value,
                    )
                )
        return np.array(nodes, NODE_TYPE)

    def parameters(self, trees: int) -> bytes:
        """Serialize the model, truncated to the given number of trees."""
        return self.nodes[self.nodes["is_root"].cumsum() <= trees].tobytes()
