"""Plan sequence packing from the histogram of chunk lengths alone (Krell et al., 2021).

The cost depends on the context length, not on the number of chunks.
"""

from bisect import bisect_left, insort
from typing import NamedTuple

import numpy as np

# For context length n there are about n**2 / 12 combinations, and the solver holds two n-by-n matrices.
MAX_CONTEXT_LENGTH = 4096
_TOLERANCE = 1e-9


class PackingStrategy(NamedTuple):
    """A combination of chunk `lengths` that share a sequence, and the number of sequences (`repeats`) that use it."""

    lengths: tuple[int, ...]
    repeats: int


def plan_sequences(histogram: np.ndarray) -> list[PackingStrategy]:
    """Return packing strategies that use every chunk exactly once.

    `histogram[n]` is the number of chunks of length n, and the last index is the context length.

    Non-negative least squares assigns a repeat count to each combination that fills a sequence. The counts are rounded
    and the remaining chunks are packed greedily, with no limit on chunks per sequence. Rounding to nearest suits large
    counts and rounding down suits small ones, so both are tried and the plan with fewer sequences is returned.
    """
    combinations = enumerate_full_combinations(len(histogram) - 1)
    repeats = solve_repeat_counts(combinations, histogram)
    plans = (
        _complete_plan(combinations, round_fn(repeats), histogram)
        for round_fn in (np.rint, np.floor)
    )
    return min(plans, key=lambda plan: sum(strategy.repeats for strategy in plan))


def enumerate_full_combinations(context_length: int) -> np.ndarray:
    """Return all combinations of up to three lengths that sum to `context_length`, as descending, zero-padded rows."""
    if not 1 <= context_length <= MAX_CONTEXT_LENGTH:
        raise ValueError(f"the window must be between 1 and {MAX_CONTEXT_LENGTH}")
    second, third = np.tril_indices(context_length // 2 + 1)
    first = context_length - second - third
    return np.column_stack((first, second, third))[first >= second]


def solve_repeat_counts(combinations: np.ndarray, histogram: np.ndarray) -> np.ndarray:
    """Find the x >= 0 that minimises |Ax - histogram|, where column j of A counts the lengths in combination j.

    Uses the Lawson-Hanson active-set method for non-negative least squares. The solution has no more combinations than
    there are lengths, so rounding error stays small. The inverse Gram matrix of the active set is updated incrementally
    as combinations enter or leave.
    """
    size = len(histogram)
    target = np.append(0.0, histogram[1:])
    slot_lengths = np.ascontiguousarray(combinations.T)
    active = np.zeros(0, int)
    weights = np.zeros(0)
    gram_inv = np.zeros((size, size))
    for _ in range(10 * size):
        residual = target - np.bincount(
            combinations[active].ravel(), np.repeat(weights, len(slot_lengths)), size
        )
        residual[0] = 0
        neg_gradient = sum(residual[lengths] for lengths in slot_lengths)
        entering = neg_gradient.argmax()
        n_active = len(active)
        column = np.bincount(combinations[entering], combinations[entering] > 0, size)
        dot_products = column[combinations[active]].sum(axis=1)
        direction = np.append(gram_inv[:n_active, :n_active] @ dot_products, -1)
        schur_complement = column @ column - dot_products @ direction[:n_active]
        if (
            neg_gradient[entering] <= _TOLERANCE * max(target.sum(), 1)
            or schur_complement <= _TOLERANCE
        ):
            break
        gram_inv[n_active] = gram_inv[:, n_active] = 0
        gram_inv[: n_active + 1, : n_active + 1] += np.outer(
            direction, direction / schur_complement
        )
        active, weights = _solve_active_set(
            np.append(active, entering),
            np.append(weights, 0),
            gram_inv,
            combinations,
            target,
        )
    repeats = np.zeros(len(combinations))
    repeats[active] = weights
    return repeats


def pack_greedily(histogram: np.ndarray) -> list[PackingStrategy]:
    """Pack chunks using best-fit decreasing, filling identical sequences in a single step."""
    context_length = len(histogram) - 1
    groups = [(context_length, (), int(histogram.sum()))]
    for length in range(context_length, 0, -1):
        remaining = int(histogram[length])
        while remaining:
            capacity, lengths, repeats = groups.pop(bisect_left(groups, (length,)))
            per_sequence = min(capacity // length, remaining)
            n_filled = min(repeats, remaining // per_sequence)
            insort(
                groups,
                (
                    capacity - per_sequence * length,
                    lengths + (length,) * per_sequence,
                    n_filled,
                ),
            )
            if n_filled < repeats:
                insort(groups, (capacity, lengths, repeats - n_filled))
            remaining -= per_sequence * n_filled
    return [
        PackingStrategy(lengths, repeats) for _, lengths, repeats in groups if lengths
    ]


def _complete_plan(
    combinations: np.ndarray, repeats: np.ndarray, histogram: np.ndarray
) -> list[PackingStrategy]:
    """Apply each combination's repeat count, capped by the available chunks, then pack the remainder greedily."""
    remaining = histogram.astype(np.int64)
    strategies = []
    for index in sorted(np.flatnonzero(repeats), key=lambda index: -repeats[index]):
        lengths = tuple(int(length) for length in combinations[index] if length)
        if n_sequences := int(
            min(
                repeats[index],
                *(remaining[length] // lengths.count(length) for length in lengths),
            )
        ):
            strategies.append(PackingStrategy(lengths, n_sequences))
            np.subtract.at(remaining, list(lengths), n_sequences)
    return strategies + pack_greedily(remaining)


def _solve_active_set(
    active: np.ndarray,
    weights: np.ndarray,
    gram_inv: np.ndarray,
    combinations: np.ndarray,
    target: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Step towards the unconstrained solution, removing combinations from the active set as their weights reach 0."""
    while True:
        block = gram_inv[: len(active), : len(active)]
        unconstrained = block @ target[combinations[active]].sum(axis=1)
        negative = np.flatnonzero(unconstrained < 0)
        if not len(negative):
            return active, unconstrained
        step_sizes = weights[negative] / (weights[negative] - unconstrained[negative])
        leaving = negative[step_sizes.argmin()]
        weights = weights + step_sizes.min() * (unconstrained - weights)
        block -= np.outer(block[leaving], block[leaving] / block[leaving, leaving])
        block[leaving] = block[-1]
        block[:, leaving] = block[:, -1]
        active[leaving], weights[leaving] = active[-1], weights[-1]
        active, weights = active[:-1], weights[:-1]
