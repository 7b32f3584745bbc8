"""Sparse multinomial logistic regression, trained with follow-the-regularised-leader (FTRL).

The optimiser is FTRL-Proximal with an elastic-net penalty (McMahan et al., KDD 2013). In each epoch, tasks
train on their shards from the same starting state, and Spark averages the resulting updates
(iterative parameter mixing). Only the model parameters (features by classes) are collected to the driver.
"""

import math
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, create_map, lit, shiftrightunsigned, xxhash64

from fundloom.functions.expressions import named_columns
from fundloom.llm import arrays
from fundloom.llm.runtime import map_batches
from fundloom.operators.frames import repartition_for_fanout

# Maps a text to a sparse vector: distinct feature indices and their values.
Featuriser = Callable[[str], tuple[np.ndarray, np.ndarray]]

SHARD_EXAMPLES = 1000


@dataclass(frozen=True)
class FtrlConfig:
    """FTRL hyperparameters. The per-feature learning rate is `alpha / (beta + sqrt(sum of squared gradients))`."""

    alpha: float = 0.5
    beta: float = 0.02
    l1: float = 0.002
    l2: float = 0.01
    epochs: int = 3

    def weights(self, state: np.ndarray) -> np.ndarray:
        """Return the weights that minimise the cumulative regularised loss. The L1 penalty makes them sparse."""
        linear_term, grad_sq_sum = state
        magnitude = np.maximum(np.abs(linear_term) - self.l1, 0)
        return (
            -np.sign(linear_term)
            * magnitude
            / ((self.beta + np.sqrt(grad_sq_sum)) / self.alpha + self.l2)
        )

    def learn(
        self,
        state: np.ndarray,
        features: np.ndarray,
        values: np.ndarray,
        target: np.ndarray,
    ) -> None:
        """Update the state in place with one example, where `target` holds the class probabilities.

        As in the paper, `z` is the accumulated linear term and `n` is the sum of squared gradients.
        """
        z, n = active_state = state[:, features]
        weights = self.weights(active_state)
        gradient = np.outer(values, softmax(values @ weights) - target)
        new_n = n + gradient**2
        state[:, features] = (
            z + gradient - (np.sqrt(new_n) - np.sqrt(n)) / self.alpha * weights,
            new_n,
        )


def softmax(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities along the last axis."""
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


def l2_normalize(values: np.ndarray) -> np.ndarray:
    """Scale a vector to unit length. A zero vector is left unchanged."""
    return values / (math.sqrt(values @ values) or 1)


def stratified_sample(
    rows: DataFrame, key: str, stratum_col: str, stratum_sizes: Mapping, max_rows: int
) -> DataFrame:
    """Sample up to `max_rows` distinct rows per stratum. `stratum_sizes` holds each stratum's distinct key count.

    Sampling depends only on the `key` column. Adds `draw`, a pseudorandom hash of the key, and `place`, the
    1-based rank within the stratum. A pre-filter keeps about twice `max_rows` per stratum, so only those are ranked.
    """
    fractions = create_map(
        *(
            lit(item)
            for name, size in stratum_sizes.items()
            for item in (name, 2 * max_rows / size)
        )
    )
    hashed_df = rows.withColumn("draw", shiftrightunsigned(xxhash64(key), 1))
    sampled_df = hashed_df.filter(
        col("draw") / 2.0**63 < fractions[col(stratum_col)]
    ).distinct()
    ranked_df = sampled_df.selectExpr(
        "*", f"row_number() OVER (PARTITION BY {stratum_col} ORDER BY draw) AS place"
    )
    return ranked_df.filter(f"place <= {max_rows}")


def fit_softmax(
    examples: DataFrame,
    featurise: Featuriser,
    shape: tuple[int, int],
    settings: FtrlConfig,
) -> np.ndarray:
    """Fit weights of `shape` (features, classes) on a materialised DataFrame of `text`, `target` and `draw`."""
    num_shards = max(1, math.ceil(examples.count() / SHARD_EXAMPLES))
    sharded_df = repartition_for_fanout(
        examples.selectExpr(f"draw % {num_shards} AS shard", "draw", "text", "target"),
        "shard",
    )
    state = np.zeros((2, *shape), np.float32)
    for epoch in range(settings.epochs):
        sorted_df = sharded_df.sortWithinPartitions(
            "shard", xxhash64("draw", lit(epoch)), "target"
        )
        updates_df = map_batches(
            sorted_df,
            _shard_changes,
            "slot long, change float",
            start=state,
            featurise=featurise,
            settings=settings,
        )
        # Sum as decimals so that the result does not depend on the order in which shards arrive.
        sum_expr = "CAST(sum(CAST(change AS decimal(18, 10))) AS double)"
        summed_updates = (
            updates_df.groupBy("slot").agg(*named_columns(change=sum_expr)).toArrow()
        )
        state.ravel()[summed_updates["slot"].to_numpy()] += (
            summed_updates["change"].to_numpy() / num_shards
        )
    return settings.weights(state)


def _shard_changes(
    batches: Iterator[pa.RecordBatch],
    start: np.ndarray,
    featurise: Featuriser,
    settings: FtrlConfig,
) -> Iterator[tuple]:
    for shard in arrays.groups(batches, "shard"):
        state = start.copy()
        for batch in shard:
            for text, target in zip(batch["text"], batch["target"].to_pylist()):
                settings.learn(
                    state, *featurise(text.as_py()), np.array(target, np.float32)
                )
        delta = (state - start).ravel()
        indices = np.flatnonzero(delta)
        yield indices, delta[indices]


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the softmax temperature that minimises cross-entropy on held-out labels, or 1 if there are none.

    Targets are smoothed as in Platt scaling to avoid overconfidence on a perfectly classified sample.
    """
    num_examples, num_classes = logits.shape
    if not num_examples or num_classes < 2:
        return 1.0
    targets = np.full(logits.shape, 1 / (num_examples + 2) / (num_classes - 1))
    targets[np.arange(num_examples), labels] = (num_examples + 1) / (num_examples + 2)
    # The loss is convex in the inverse temperature, so bisect on the sign of its gradient.
    low, high = 0.01, 100.0
    for _ in range(50):
        mid = math.sqrt(low * high)
        if ((softmax(logits * mid) - targets) * logits).sum() > 0:
            high = mid
        else:
            low = mid
    return 1 / mid
