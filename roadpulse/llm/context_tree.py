"""A byte-level language model by context-tree weighting.

Every byte is eight decisions, one for each bit. Each decision is predicted in
the contexts of no, one, two, ... bytes before it by Krichevsky-Trofimov
estimates. The weighting of the context tree says how much each depth is to be
trusted in each context: as much as it would have shortened the training texts.

The tree has a node for every context that occurs, however rare, so it grows
with the corpus and no process ever holds all of it. A run is a byte with the
DEPTH bytes before it. All runs whose nearest SHARED bytes agree are weighed
together, apart from others. Only the sums of shorter contexts than that come
together in one place; there are as many as the texts have different sequences
of SHARED bytes, at most.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from typing import NamedTuple

import numpy as np

from roadpulse.llm.texts import Texts, mix

DEPTH = 5
SHARED = 3
# Stands before and after each text; no byte of UTF-8.
MARK = 0xFF


class Layer(NamedTuple):
    """All decisions in contexts of one length, in the order of their names.

    A name is the bits of the byte decided before, behind a one, and then the context, nearest byte first. `made`
    and `ones` count the decisions and their ones, `code` is the weighted log probability of their outcomes, and
    `trust` the share in it of the estimate made here, against those of longer contexts.
    """

    names: np.ndarray
    made: np.ndarray
    ones: np.ndarray
    code: np.ndarray
    trust: np.ndarray


class Mixture(NamedTuple):
    """What contexts up to one length say of each decision: `mixed` is their part of the probability of a one,
    `left` the weight that longer ones have, and `one` the estimate of the longest that has seen the decision."""

    names: np.ndarray
    mixed: np.ndarray
    left: np.ndarray
    one: np.ndarray


def runs_of(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """The run of every byte and end, as a number: the byte first, then those before it, nearest first.

    Text i has the runs first[i]:first[i + 1].
    """
    n = len(texts.offsets) - 1
    spaced = np.full(len(texts.data) + DEPTH * (n + 1), MARK, dtype=np.uint8)
    first = texts.offsets + np.arange(n + 1)
    # Where the window of each run starts: DEPTH bytes before the one to predict.
    places = np.arange(first[-1]) + np.repeat((DEPTH - 1) * np.arange(n), np.diff(first))
    inside = np.ones(len(places), dtype=bool)
    inside[first[1:] - 1] = False
    spaced[places[inside] + DEPTH] = texts.data
    # Eight bytes read as one little-endian number from every place; the last two are cut off.
    windows = np.ndarray(len(spaced) - 7, "<u8", spaced, strides=(1,))
    return windows[places] & np.uint64((1 << 8 * (DEPTH + 1)) - 1), first


def count_runs(slices: Iterable[tuple[Texts, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """All different runs in order, and how often each occurs in texts to learn from; a flag for each text says which are."""
    parts = []
    for texts, learn in slices:
        runs, first = runs_of(texts)
        runs = np.sort(runs << np.uint64(1) | np.repeat(learn, np.diff(first)).astype(np.uint64))
        parts.append(_sum_equal(runs >> np.uint64(1), (runs & np.uint64(1)).astype(np.int64)))
    return add_counts(*zip(*parts)) if parts else (np.zeros(0, np.uint64), np.zeros(0, np.int64))


def add_counts(runs: Iterable[np.ndarray], counts: Iterable[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    runs, counts = np.concatenate(runs), np.concatenate(counts)
    order = np.argsort(runs, kind="stable")
    return _sum_equal(runs[order], counts[order])


def _starts(ordered: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.concatenate([np.ones(min(len(ordered), 1), bool), ordered[1:] != ordered[:-1]]))


def _sum_equal(ordered: np.ndarray, *values: np.ndarray) -> tuple[np.ndarray, ...]:
    first = _starts(ordered)
    return ordered[first], *(np.add.reduceat(x, first) if len(first) else x for x in values)


def bucket_of(runs: np.ndarray, buckets: int) -> np.ndarray:
    """Runs that are weighed together share a bucket."""
    nearest = runs >> np.uint64(8 * (DEPTH - SHARED)) & np.uint64((1 << 8 * SHARED) - 1)
    return (mix(nearest) % np.uint64(buckets)).astype(np.int64)


def deepest_layer(runs: np.ndarray, counts: np.ndarray) -> tuple[Layer, np.ndarray, np.ndarray]:
    """The decisions of different runs in their whole contexts; with each run's eight, their places there and outcomes."""
    byte, context = (runs >> np.uint64(8 * DEPTH)).astype(np.int64), (runs & np.uint64((1 << 8 * DEPTH) - 1)).astype(np.int64)
    bit = np.arange(8)[:, None]
    names = (1 << bit | byte >> 8 - bit) << 8 * DEPTH | context
    outcomes = byte >> 7 - bit & 1
    names, which = np.unique(names, return_inverse=True)
    which = which.reshape(outcomes.shape)
    made, ones = (np.bincount(which.ravel(), x.ravel(), len(names)) for x in (np.broadcast_to(counts, which.shape), outcomes * counts))
    return Layer(names, made, ones, estimates_code(made, ones), np.ones(len(names))), which, outcomes


def shorter_sums(layer: Layer) -> tuple[np.ndarray, ...]:
    """Names, `made`, `ones` and `code`, summed over the contexts that differ in their farthest byte only."""
    return _sum_equal(layer.names >> 8, layer.made, layer.ones, layer.code)


def weigh(names: np.ndarray, made: np.ndarray, ones: np.ndarray, longer: np.ndarray) -> Layer:
    """Weigh the estimates made in these contexts against the longer ones."""
    own = estimates_code(made, ones)
    code = np.logaddexp(own, longer) - np.log(2)
    return Layer(names, made, ones, code, np.exp(own - np.log(2) - code))


def estimates_code(made: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """The log probability that Krichevsky-Trofimov estimates gave the outcomes of decisions."""
    return log_gamma(ones + 0.5) + log_gamma(made - ones + 0.5) - log_gamma(made + 1) - np.log(np.pi)


def log_gamma(x: np.ndarray) -> np.ndarray:
    """ln Gamma(x) for x > 0: Stirling's series at x + 7, stepped back down."""
    y = x + 7
    steps = np.log(x * (x + 1) * (x + 2) * (x + 3) * (x + 4) * (x + 5) * (x + 6))
    return (y - 0.5) * np.log(y) - y + 0.5 * np.log(2 * np.pi) + 1 / (12 * y) - 1 / (360 * y**3) + 1 / (1260 * y**5) - steps


def mix_in(above: Mixture | None, layer: Layer) -> Mixture:
    """Add the estimates of contexts one byte longer. A decision never made there is left to the shorter context."""
    mixed, left, one = 0.0, 1.0, 0.5
    if above is not None:
        at = np.searchsorted(above.names, layer.names >> 8)
        mixed, left, one = above.mixed[at], above.left[at], above.one[at]
    one = np.where(layer.made > 0, (layer.ones + 0.5) / (layer.made + 1), one)
    return Mixture(layer.names, mixed + left * layer.trust * one, left * (1 - layer.trust), one)


def shared_sums(runs: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, ...]:
    """What runs of a bucket add to the contexts shorter than SHARED."""
    layer = deepest_layer(runs, counts)[0]
    for _ in range(DEPTH - SHARED):
        layer = weigh(*shorter_sums(layer))
    return shorter_sums(layer)


def mix_shared(names: np.ndarray, made: np.ndarray, ones: np.ndarray, longer: np.ndarray) -> Mixture:
    """The mixture of all contexts shorter than SHARED from the sums of all buckets, in the order of their names."""
    layers = [weigh(names, made, ones, longer)]
    for _ in range(SHARED - 1):
        layers.append(weigh(*shorter_sums(layers[-1])))
    mixture = None
    for layer in reversed(layers):
        mixture = mix_in(mixture, layer)
    return mixture


def log10_of_runs(runs: np.ndarray, counts: np.ndarray, shared: Mixture) -> np.ndarray:
    """log10 of the probability of each run's byte after the others, for all different runs of a bucket."""
    layer, which, outcomes = deepest_layer(runs, counts)
    layers = [layer]
    for _ in range(DEPTH - SHARED):
        layers.append(weigh(*shorter_sums(layers[-1])))
    mixture = shared
    for layer in reversed(layers):
        mixture = mix_in(mixture, layer)
    one = mixture.mixed[which]
    return np.log10(np.where(outcomes == 1, one, 1 - one)).sum(axis=0)


def finder(known: np.ndarray) -> Callable[[np.ndarray], np.ndarray]:
    """A function that gives the places of runs in `known`, which is in order and holds them all."""
    bits = max(10, len(known).bit_length() + 2)

    def slot_of(runs: np.ndarray) -> np.ndarray:
        return runs * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - bits)

    # One guess for each run; the few that share a slot with another are searched for.
    guesses = np.zeros(1 << bits, dtype=np.int32)
    guesses[slot_of(known)] = np.arange(len(known))

    def find(runs: np.ndarray) -> np.ndarray:
        at = guesses[slot_of(runs)]
        wrong = np.flatnonzero(known[at] != runs)
        at[wrong] = np.searchsorted(known, runs[wrong])
        return at

    return find


def log10_probabilities(texts: Texts, find: Callable[[np.ndarray], np.ndarray], log10: np.ndarray) -> np.ndarray:
    """log10 of the probability of each text, its end included, from that of every run in it."""
    runs, first = runs_of(texts)
    return np.add.reduceat(log10[find(runs)].astype(np.float64), first[:-1])
