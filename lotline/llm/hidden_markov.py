"""A hidden Markov model over integer symbols, trained with Baum-Welch on a DataFrame of sequences.

Each pass runs the scaled forward-backward algorithm (Rabiner, 1989) over every full sequence. Tasks accumulate their
expected counts in place, Spark aggregates the partial counts by symbol, and only the totals reach the driver.
"""

import logging
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from lotline.llm.batches import (
    get_bytes_and_offsets,
    sizes_to_offsets,
    segment_positions,
    split_by_size,
)
from lotline.shipping import ship_package

log = logging.getLogger(__name__)

SYMBOL_DTYPE = np.dtype("<u2")

# Approximate number of (symbol, state) pairs processed at a time. Forward-backward stores two values per pair.
CELLS_AT_ONCE = 2**22

# A high initial self-transition probability lets the states learn language and style within a few passes.
INITIAL_SELF_TRANSITION_PROB = 0.95


@dataclass(frozen=True)
class Lockstep:
    """Non-empty sequences packed in time-major order, longest first, so each time step is vectorized across them."""

    symbols: np.ndarray
    owners: np.ndarray
    steps: list[slice]

    @classmethod
    def groups_of(cls, sequences: pa.Array, target_size: int) -> Iterator["Lockstep"]:
        """Yield groups of similar-length sequences, about ``target_size`` symbols per group.

        ``owners`` maps each symbol to the index of its sequence in ``sequences``.
        """
        lengths = pc.binary_length(sequences).to_numpy() // SYMBOL_DTYPE.itemsize
        order = np.argsort(-lengths, kind="stable")
        for chunk in split_by_size(lengths[order], target_size):
            indices = order[chunk]
            sizes = lengths[order[chunk]]
            positions = segment_positions(sizes)
            batch_sizes = np.bincount(positions)
            starts = sizes_to_offsets(batch_sizes)
            symbols = np.empty(len(positions), np.intp)
            ranks = np.repeat(np.arange(len(indices)), sizes)
            symbols[starts[positions] + ranks] = get_bytes_and_offsets(
                sequences.take(indices)
            )[0].view(SYMBOL_DTYPE)
            yield cls(
                symbols,
                indices[segment_positions(batch_sizes)],
                [slice(*bounds) for bounds in pairwise(starts.tolist())],
            )


@dataclass(frozen=True)
class HiddenMarkovModel:
    """An HMM with probabilities ``start[state]``, ``transition[state, next_state]`` and ``emission[symbol, state]``."""

    start: np.ndarray
    transition: np.ndarray
    emission: np.ndarray

    @classmethod
    def fit(
        cls,
        sequences: DataFrame,
        symbol_counts: np.ndarray,
        states: int,
        passes: int,
        seed: int,
    ) -> "HiddenMarkovModel":
        """Train on the binary column ``symbols``. Emissions are smoothed towards the overall symbol frequencies."""
        prior = (
            (symbol_counts + 0.5)
            / (symbol_counts + 0.5).sum()
            * (np.count_nonzero(symbol_counts) / states + 1)
        )
        noise = np.random.default_rng(seed).lognormal(size=(len(prior), states))
        transition = (
            INITIAL_SELF_TRANSITION_PROB * np.eye(states)
            + (1 - INITIAL_SELF_TRANSITION_PROB) / states
        )
        model = cls(
            np.full(states, 1 / states),
            transition,
            _normalize(prior[:, None] * noise, axis=0),
        )
        for iteration in range(passes):
            start, transition, emission = np.split(
                model.expected_counts(sequences), [1, 1 + states]
            )
            model = cls(
                _normalize(start[0] + 1, 0),
                _normalize(transition + 1, 1),
                _normalize(emission + prior[:, None], 0),
            )
            log.info("finished Baum-Welch pass %d of %d", iteration + 1, passes)
        return model

    def expected_counts(self, sequences: DataFrame) -> np.ndarray:
        """Compute the expected counts over all sequences (the E-step).

        The result has one column per state: a row of start counts, then the transition rows, then the emission rows.
        """
        ship_package(sequences.sparkSession)
        state_cols = [f"state_{i}" for i in range(len(self.start))]
        shape = (1 + len(state_cols) + len(self.emission), len(state_cols))

        def compute_partition_counts(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            counts = np.zeros(shape)
            for batch in batches:
                for group in Lockstep.groups_of(
                    batch["symbols"], CELLS_AT_ONCE // len(state_cols)
                ):
                    self._add_counts(group, counts)
            row_ids = np.flatnonzero(counts.any(axis=1))
            yield pa.record_batch(
                [row_ids, *counts[row_ids].T.astype(np.float32, order="C")],
                ["row", *state_cols],
            )

        partial_counts = sequences.mapInArrow(
            compute_partition_counts,
            ", ".join(["row bigint", *[f"{name} float" for name in state_cols]]),
        )
        row_ids, *sums = (
            partial_counts.groupBy("row").sum(*state_cols).toArrow().columns
        )
        totals = np.zeros(shape)
        totals[row_ids.to_numpy()] = np.column_stack(sums)
        return totals

    def log10_likelihoods(self, sequences: pa.Array) -> np.ndarray:
        """Compute the exact log10 likelihood of each sequence, marginalized over all state paths."""
        totals = np.zeros(len(sequences))
        for group in Lockstep.groups_of(sequences, CELLS_AT_ONCE // len(self.start)):
            _, scales = self._forward(
                self.emission.take(group.symbols, axis=0), group.steps
            )
            totals += np.bincount(group.owners, np.log10(scales), len(totals))
        return totals

    def _forward(
        self, emissions: np.ndarray, steps: list[slice]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run the forward pass, returning P(state | symbols so far) and P(symbol | previous symbols) per position."""
        transition = self.transition.astype(emissions.dtype)
        predicted = self.start.astype(emissions.dtype)[None]
        ones = np.ones_like(transition)
        state_probs = np.empty_like(emissions)
        scales = np.empty(len(emissions), emissions.dtype)
        for step in steps:
            joint = predicted[: step.stop - step.start] * emissions[step]
            totals = joint.dot(ones)
            scales[step] = totals[:, 0]
            predicted = np.divide(joint, totals, out=state_probs[step]).dot(transition)
        return state_probs, scales

    def _add_counts(self, group: Lockstep, counts: np.ndarray) -> None:
        """Run forward-backward to get the state posteriors, and add the expected counts to ``counts`` in place."""
        emissions = self.emission.astype(np.float32).take(group.symbols, axis=0)
        state_probs, scales = self._forward(emissions, group.steps)
        emissions /= scales[:, None]
        transition_t = self.transition.T.astype(np.float32, order="C")
        transition_sums = np.zeros_like(self.transition)
        for step, prev_step in pairwise(reversed(group.steps)):
            prev_active = slice(
                prev_step.start, prev_step.start + step.stop - step.start
            )
            evidence = emissions[step]
            prev_probs = state_probs[prev_active]
            transition_sums += prev_probs.T.dot(evidence)
            beta = evidence.dot(transition_t)
            emissions[prev_active] *= beta
            prev_probs *= beta

        start, transition, emission = np.split(counts, [1, 1 + len(self.start)])
        start += state_probs[group.steps[0]].sum(axis=0, dtype=np.float64)
        transition += transition_sums * self.transition
        for state, weights in enumerate(state_probs.T):
            emission[:, state] += np.bincount(group.symbols, weights, len(emission))


def _normalize(weights: np.ndarray, axis: int) -> np.ndarray:
    return weights / weights.sum(axis=axis, keepdims=True)
