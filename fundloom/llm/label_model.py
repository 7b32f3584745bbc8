"""Weak supervision label model that estimates labelling function accuracies by expectation-maximisation (EM).

Each labelling function votes good or bad on a row, or abstains. No ground-truth labels are needed. As in
Dawid and Skene (1979), votes are conditionally independent given the true class, and each function has
a separate accuracy per class. Abstentions carry no information. Rows with the same votes are equivalent,
so Spark counts the vote patterns in a single pass and EM iterates over those counts: on the driver when
they are small enough to collect, and as Spark jobs otherwise. Both paths give the same result.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from fundloom.llm import arrays
from fundloom.llm.runtime import map_batches, workspace

# Vote patterns are collected to the driver only if they contain at most this many votes in total.
GATHERED_VOTES = 1 << 22
# Each estimate is smoothed towards its prior below, using this pseudo-count.
PRIOR_ROWS = 2
PRIOR_GOOD_SHARE = 0.8
PRIOR_ACCURACY_ON_GOOD = 0.95
PRIOR_ACCURACY_ON_BAD = 0.4
# Bad rows have several types of defect. If accuracy on bad rows could approach 0 or 1, the most
# common defect in a corpus would dominate, and rows with other defects would be scored as good.
ACCURACY_ON_BAD_RANGE = (0.1, 0.7)


@dataclass(frozen=True)
class LabellingFunction:
    """A heuristic that votes bad if the SQL predicate `bad` is true, else good if `good` is true, else abstains."""

    name: str
    good: str
    bad: str

    @property
    def vote(self) -> str:
        """SQL expression for the vote: 1 for good, 2 for bad and 0 for abstain."""
        return f"CASE WHEN {self.bad} THEN 2 WHEN {self.good} THEN 1 ELSE 0 END"


@dataclass(frozen=True)
class LabelModel:
    """The estimated fraction of good rows and the per-class accuracy of each labelling function."""

    labellers: Sequence[LabellingFunction]
    good_share: float
    accuracy_on_good: np.ndarray
    accuracy_on_bad: np.ndarray

    def evidence(self) -> np.ndarray:
        """Return the log-likelihood ratio of good to bad for each labelling function and vote."""
        good_acc = self.accuracy_on_good
        bad_acc = self.accuracy_on_bad
        return np.log(
            np.column_stack(
                (
                    np.ones(len(good_acc)),
                    good_acc / (1 - bad_acc),
                    (1 - good_acc) / bad_acc,
                )
            )
        )

    @property
    def prior_log_odds(self) -> float:
        """The log odds that a row is good when all labelling functions abstain."""
        return math.log(self.good_share / (1 - self.good_share))

    def posterior(self) -> Column:
        """Return the posterior probability that a row is good, given its votes."""
        terms = (
            f"element_at(array({', '.join(f'{weight!r}D' for weight in weights)}), 1 + {labeller.vote})"
            for labeller, weights in zip(self.labellers, self.evidence().tolist())
        )
        return expr(f"1 / (1 + exp(-({self.prior_log_odds!r}D + {' + '.join(terms)})))")


def fit_label_model(
    rows: DataFrame, labellers: Sequence[LabellingFunction], iterations: int = 200
) -> LabelModel:
    """Fit the model to the votes of one or more labelling functions on all rows. Empty input returns the prior."""
    if not labellers:
        raise ValueError("A label model needs a labeller")
    pattern_expr = f"concat({', '.join(f'char({labeller.vote})' for labeller in labellers)}) AS pattern"
    with workspace(rows.sparkSession, "votes") as materialize:
        counts_df = materialize(rows.groupBy(expr(pattern_expr)).count())
        fits_on_driver = counts_df.count() * len(labellers) <= GATHERED_VOTES
        local_batches = (
            counts_df.toArrow().sort_by("pattern").to_batches()
            if fits_on_driver
            else None
        )

        def run_e_step(model: LabelModel | None) -> np.ndarray:
            if fits_on_driver:
                partial_counts = _expected_rows(local_batches, model)
            else:
                partial_counts_df = map_batches(
                    counts_df, _expected_rows, "cell int, rows double", model=model
                )
                partial_counts = partial_counts_df.groupBy("cell").sum("rows").collect()
            expected_counts = np.zeros((2, 1 + 2 * len(labellers)))
            for index, count in partial_counts:
                expected_counts.flat[index] += count
            return expected_counts

        expected_counts = run_e_step(None)
        for _ in range(iterations - 1):
            previous_counts, expected_counts = expected_counts, run_e_step(
                _maximize_likelihood(labellers, expected_counts)
            )
            if np.allclose(previous_counts, expected_counts, rtol=1e-9, atol=0):
                break
        return _maximize_likelihood(labellers, expected_counts)


def _expected_rows(
    batches: Iterable[pa.RecordBatch], model: LabelModel | None
) -> Iterator[tuple]:
    """Yield the flat indices and values of each batch's expected count matrix.

    The matrix has one row per class (good, bad). Its columns are the total row count, the good votes
    of each labelling function, then the bad votes of each.
    """
    for batch in filter(len, batches):
        votes = arrays.flatten_bytes(batch["pattern"])[0].reshape(len(batch), -1)
        if model:
            log_odds = model.prior_log_odds + model.evidence()[
                np.arange(votes.shape[1]), votes
            ].sum(axis=1)
            good_prob = np.exp(-np.logaddexp(0, -log_odds))
        else:
            # Initialise EM by treating rows with fewer than two bad votes as good.
            good_prob = np.where((votes == 2).sum(axis=1) < 2, 1.0, 0.0)
        class_counts = np.stack((good_prob, 1 - good_prob)) * batch["count"].to_numpy()
        expected_counts = class_counts @ np.column_stack(
            (np.ones(len(votes)), votes == 1, votes == 2)
        )
        yield np.arange(expected_counts.size), expected_counts.ravel()


def _maximize_likelihood(
    labellers: Sequence[LabellingFunction], expected_counts: np.ndarray
) -> LabelModel:
    (good_passed, good_failed), (bad_passed, bad_failed) = expected_counts[
        :, 1:
    ].reshape(2, 2, -1)
    good_acc = _smoothed_rate(good_passed, good_failed, PRIOR_ACCURACY_ON_GOOD)
    bad_acc = _smoothed_rate(bad_failed, bad_passed, PRIOR_ACCURACY_ON_BAD).clip(
        *ACCURACY_ON_BAD_RANGE
    )
    good_share = float(_smoothed_rate(*expected_counts[:, 0], PRIOR_GOOD_SHARE))
    # Clamp to chance level: a labelling function may be uninformative, but its votes are never inverted.
    return LabelModel(labellers, good_share, np.maximum(good_acc, 1 - bad_acc), bad_acc)


def _smoothed_rate(hits, misses, prior: float):
    return (hits + PRIOR_ROWS * prior) / (hits + misses + PRIOR_ROWS)
