"""Token probabilities by mixing the bit predictors of several contexts.

Tokens are the leaves of a balanced binary tree, and a token is the series of turns
that leads to it.  Each turn is predicted three times, from how often tokens on either
side occurred in all texts, in this kind of text, and after such an ending of the word
before.  The predictions are mixed in the logistic domain by weights that a gate
selects by how much the contexts have seen.  The weights are refined online, level by
level, from training tokens predicted as if that one occurrence hadn't been seen.

Both turns at a node are predicted with the same weights, so the probabilities of all
leaves add up to one in every context.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np

PREDICTORS = 3
KIND_LEVELS, ENDING_LEVELS = 16, 8
GATES = KIND_LEVELS * ENDING_LEVELS
LEARNED_AT_ONCE = 1 << 15
# What earlier batches still count for in the curvature that sets the step length.
MEMORY = 0.98
# Weight of the less specific prediction, in occurrences.
BACKING = 1.0


@dataclass
class GatedWeights:
    """Mixing weights by gate, refined by online Newton steps."""

    weights: np.ndarray = field(default_factory=lambda: np.tile([0.0, 0.6, 0.4], (GATES, 1)))
    curvature: np.ndarray = field(default_factory=lambda: np.tile(np.eye(PREDICTORS) * 20.0, (GATES, 1, 1)))

    def mixed(self, inputs: np.ndarray, gate: np.ndarray) -> np.ndarray:
        return np.clip(np.einsum("ij,ij->i", inputs, self.weights[gate]), -30, 30)

    def learn(self, inputs: np.ndarray, gate: np.ndarray, times: np.ndarray) -> None:
        """Learns from the predictions of turns that were taken ``times`` times."""
        chance = 1 / (1 + np.exp(-self.mixed(inputs, gate)))
        missing, spread = times * (1 - chance), times * chance * (1 - chance)
        slope = np.stack([np.bincount(gate, missing * x, GATES) for x in inputs.T], 1)
        self.curvature *= MEMORY
        for i in range(PREDICTORS):
            for j in range(i + 1):
                added = np.bincount(gate, spread * inputs[:, i] * inputs[:, j], GATES)
                self.curvature[:, i, j] += added
                if i != j:
                    self.curvature[:, j, i] += added
        steady = self.curvature + np.eye(PREDICTORS)
        self.weights += np.clip(np.linalg.solve(steady, slope[:, :, None])[:, :, 0], -0.5, 0.5)


def running_counts(place: np.ndarray, times: np.ndarray, leaves: int, contexts: int, context: np.ndarray | int = 0) -> np.ndarray:
    """For each context how often the leaves before each place occurred."""
    counts = np.bincount(place + np.int64(leaves) * context, times, leaves * contexts).reshape(contexts, leaves)
    return np.concatenate([np.zeros((contexts, 1)), np.cumsum(counts, 1)], 1)


def leaf_scores(leaf: np.ndarray, kind: np.ndarray, ending: np.ndarray, times: np.ndarray, learn: np.ndarray, leaves: int) -> np.ndarray:
    """log10 probability of each ``leaf`` (0 to ``leaves`` - 1) in its context.

    ``times`` says how often the leaf occurred there in training, and is 0 where it is
    only asked for.  A leaf may come once for each context.  Weights are refined from
    the entries where ``learn`` holds.
    """
    in_all = running_counts(leaf, times, leaves, 1)[0]
    in_kind = running_counts(leaf, times, leaves, int(kind.max(initial=0)) + 1, kind)
    after = running_counts(leaf, times, leaves, int(ending.max(initial=0)) + 1, ending)
    weights, out = GatedWeights(), np.zeros(len(leaf))
    low, high = np.zeros(len(leaf), np.int64), np.full(len(leaf), leaves)
    entry = np.arange(len(leaf) if leaves > 1 else 0)

    def predictions(at: np.ndarray, bounds: tuple[np.ndarray, ...], left_out: int) -> tuple[np.ndarray, np.ndarray]:
        """Each context's prediction that the turn goes where it did, and the gate."""
        a, b, c, d = (x[at] for x in bounds)
        k, e = kind[entry[at]], ending[entry[at]]
        width = 0.5 * (b - a), 0.5 * (d - c)
        chance = (in_all[b] - in_all[a] - left_out + width[0]) / (in_all[d] - in_all[c] - left_out + width[1])
        kind_seen, ending_seen = in_kind[k, d] - in_kind[k, c] - left_out, after[e, d] - after[e, c] - left_out
        of_kind = (in_kind[k, b] - in_kind[k, a] - left_out + BACKING * chance) / (kind_seen + BACKING)
        of_ending = (after[e, b] - after[e, a] - left_out + BACKING * chance) / (ending_seen + BACKING)
        inputs = np.stack([chance, of_kind, of_ending], 1)
        inputs = np.log(inputs / (1 - inputs))
        gate = np.minimum(np.log2(kind_seen + 1), KIND_LEVELS - 1).astype(np.int64) * ENDING_LEVELS
        return inputs, gate + np.minimum(np.log2(ending_seen + 1) / 2, ENDING_LEVELS - 1).astype(np.int64)

    while len(entry):
        middle = (low + high) >> 1
        right = leaf[entry] >= middle
        own_low, own_high = np.where(right, middle, low), np.where(right, high, middle)
        bounds = own_low, own_high, low, high
        lessons = np.flatnonzero(learn[entry])
        for at in range(0, len(lessons), LEARNED_AT_ONCE):
            some = lessons[at : at + LEARNED_AT_ONCE]
            weights.learn(*predictions(some, bounds, 1), times[entry[some]])
        for at in range(0, len(entry), LEARNED_AT_ONCE):
            some = np.arange(at, min(at + LEARNED_AT_ONCE, len(entry)))
            out[entry[some]] -= np.log1p(np.exp(-weights.mixed(*predictions(some, bounds, 0)))) / np.log(10)
        going_on = own_high - own_low > 1
        entry, low, high = entry[going_on], own_low[going_on], own_high[going_on]
    return out
