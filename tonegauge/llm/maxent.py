"""The arithmetic of the hashed maximum-entropy model, for a batch of tokens inside a task.

A token is the frequency rank of one of the commonest words, or else the word's own hash; rank 0 is
the end of a text. Tokens map to classes, and a class is predicted digit by digit, each digit with a
softmax over ``BRANCHES`` choices. A feature of the history, hashed together with the digits so far,
selects one row of weights for it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from tonegauge.llm.batches import splitmix64_finalize

BRANCH_BITS = 4
BRANCHES = 1 << BRANCH_BITS
LEVELS = 3
CLASSES = BRANCHES**LEVELS

# So many words are a class each, and as many classes are shared by all others.
SINGLETON_CLASSES = CLASSES // 2

END = 0
# Tells a hash from a rank.
_HASHED = 1 << 31

# How far back each feature looks: a bigram, a trigram and a skip-bigram.
FEATURES = ((1,), (1, 2), (2,))

_BATCH_TOKENS = 4096
_GOLDEN = np.uint64(0x9E3779B97F4A7C15)
_SHIFTS = BRANCH_BITS * np.arange(LEVELS - 1, -1, -1)[:, None]
_FIRST_NODES = (BRANCHES ** np.arange(LEVELS)[:, None] - 1) // (BRANCHES - 1)
# The largest step that the tokens of one batch may take together on one row.
_MAX_STEP = 2.0
# How sharply the loss is taken to curve along a row, to tell how far its steps have brought it.
_CURVATURE = 0.125


def encode_tokens(words: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    """The tokens of words with these 64-bit hashes and ranks; a rare word may have the rank -1."""
    has_own_class = (ranks >= 0) & (ranks < SINGLETON_CLASSES)
    return np.where(has_own_class, ranks, words | _HASHED).astype(np.uint32)


def assign_classes(tokens: np.ndarray) -> np.ndarray:
    """The most frequent words are classes of their own, and hashes spread all others evenly."""
    tokens = tokens.astype(np.int64)
    return np.where(
        tokens < SINGLETON_CLASSES,
        tokens,
        SINGLETON_CLASSES + tokens % SINGLETON_CLASSES,
    )


def branch_priors(class_mass: np.ndarray) -> np.ndarray:
    """For each node of the class tree, the probability of each branch when history is ignored."""
    mass = np.concatenate(
        [
            class_mass.reshape(BRANCHES**level, BRANCHES, -1).sum(axis=2)
            for level in range(LEVELS)
        ]
    )
    totals = mass.sum(axis=1, keepdims=True)
    return (mass / np.where(totals > 0, totals, 1)).astype(np.float32)


def init_weights(hash_bits: int) -> np.ndarray:
    """Zero weights, with which the model gives exactly the priors."""
    return np.zeros((len(FEATURES) << hash_bits, BRANCHES), np.float16)


def upcast_for_scoring(weights: np.ndarray, tokens: int) -> np.ndarray:
    """The same weights in single precision, if scoring would convert more rows than there are."""
    is_worth_it = tokens * LEVELS * len(FEATURES) > len(weights)
    return weights.astype(np.float32, copy=False) if is_worth_it else weights


def log10_lift(
    weights: np.ndarray, priors: np.ndarray, tokens: np.ndarray
) -> np.ndarray:
    """For each token, log10 of its class's probability in its context over the class's prior."""
    lifts = [np.empty(0)]
    for rows, nodes, branches in _batches(tokens, len(weights) // len(FEATURES)):
        logits, _, totals = _forward(weights, priors, rows, nodes)
        chosen = logits[np.arange(len(branches)), branches] - np.log(totals)
        lifts.append(chosen.reshape(LEVELS, -1).sum(axis=0, dtype=np.float64))
    return np.concatenate(lifts) / np.log(10)


def run_sgd_pass(
    weights: np.ndarray,
    visits: np.ndarray,
    priors: np.ndarray,
    tokens: np.ndarray,
    rate: float,
) -> None:
    """One pass of mini-batch gradient steps on the log-likelihood, in place.

    A row's step shrinks with the square root of its ``visits``, which this pass adds to.
    """
    # Adding two weights at a time, as one complex number, halves the scattered writes.
    pairs = weights.reshape(-1).view(np.complex64)
    lanes = np.arange(BRANCHES // 2)
    for rows, nodes, branches in _batches(tokens, len(weights) // len(FEATURES)):
        _, gradient, totals = _forward(weights, priors, rows, nodes)
        gradient /= -totals[:, None]
        gradient[np.arange(len(branches)), branches] += 1
        for feature_rows in rows:
            before = visits.take(feature_rows)
            np.add.at(visits, feature_rows, 1.0)
            after = visits.take(feature_rows)
            step = np.minimum(rate / np.sqrt(after), _MAX_STEP / (after - before))
            change = (
                (gradient * step.astype(np.float32)[:, None])
                .reshape(-1)
                .view(np.complex64)
            )
            np.add.at(
                pairs, (feature_rows[:, None] * len(lanes) + lanes).reshape(-1), change
            )


def reach(before: np.ndarray, visits: np.ndarray, rate: float) -> np.ndarray:
    """About which share of the way to its optimum a row goes in so many further ``visits``."""
    steps = 2 * rate * visits / (np.sqrt(before + visits) + np.sqrt(before))
    return (steps / (steps + 1 / _CURVATURE)).astype(np.float32)[:, None]


def _forward(
    weights: np.ndarray, priors: np.ndarray, rows: list[np.ndarray], nodes: np.ndarray
):
    logits = weights.take(rows[0], axis=0).astype(np.float32, copy=False)
    for feature_rows in rows[1:]:
        logits += weights.take(feature_rows, axis=0)
    mass = np.exp(logits)
    mass *= priors.take(nodes, axis=0)
    return logits, mass, np.einsum("ij->i", mass)


def _batches(tokens: np.ndarray, table_rows: int) -> Iterator[tuple]:
    """For every token and level: the weight row of each feature, the node and the true branch."""
    history = [tokens]
    for distance in range(1, max(map(max, FEATURES)) + 1):
        earlier = np.insert(history[-1], 0, END)[:-1]
        history.append(
            earlier if distance == 1 else np.where(history[-1] == END, END, earlier)
        )

    shift = 65 - table_rows.bit_length()
    for first in range(0, len(tokens), _BATCH_TOKENS):
        part = slice(first, first + _BATCH_TOKENS)
        digits = assign_classes(tokens[part]) >> _SHIFTS
        nodes = _FIRST_NODES + (digits >> BRANCH_BITS)
        rows = []
        for number, distances in enumerate(FEATURES):
            context = np.uint64(0)
            for distance in distances:
                context = splitmix64_finalize(context + history[distance][part])
            key = (context + nodes.astype(np.uint64)) * _GOLDEN
            hashed = ((key ^ key >> 32) * _GOLDEN >> shift).view(np.int64)
            rows.append(hashed.reshape(-1) + number * table_rows)
        yield rows, nodes.reshape(-1), (digits & (BRANCHES - 1)).reshape(-1)
