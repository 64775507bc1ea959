"""Weighted word shingles and their DartMinHash signatures (Christiani, 2020).

Each element seeds a unit-rate Poisson process of points ("darts") in the weight-rank plane. A dart
hits a document if it falls below the document's weight for that element. Each dart is hashed to
one signature coordinate, which keeps the hit with the minimum rank. Two documents agree in a
coordinate with probability equal to their weighted Jaccard similarity. For ``n`` elements and
``k`` coordinates, the cost is ``O(n + k log k)`` rather than ``O(nk)``.
"""

import itertools
import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wardcast.llm.arrays import GOLDEN, hash_words, mix64, nth_hash, ragged_indices

# Poisson(1) CDF of the number of darts in a unit cell, scaled by 2 ** 64.
_DART_COUNT_CDF = np.uint64(
    np.cumsum([math.exp(-1) / math.factorial(count) for count in range(16)]) * 2.0**64
)
# Bit fields of a dart's hash: rank (time) and weight (height) within its cell, then coordinate.
_TIME_BITS = 36
_HEIGHT_BITS = 12
_COORDINATE_BITS = 16
_NO_HIT = np.iinfo(np.int64).max


class WeightedSet(NamedTuple):
    """Sorted, distinct element hashes and their positive weights."""

    elements: np.ndarray
    weights: np.ndarray


def shingle_sets(texts: pa.Array, shingle_size: int) -> Iterator[WeightedSet]:
    """Yield the weighted set of lower-cased word shingles for each text.

    A text with fewer than ``shingle_size`` words produces a single shingle. Weights are
    ``1 + log(count)``, so a repeated line cannot dominate the rest of the text.
    """
    hashes, text_idx = hash_words(pc.utf8_lower(texts))
    for word_hashes in np.split(
        hashes, np.searchsorted(text_idx, np.arange(1, len(texts)))
    ):
        shingles = np.zeros(max(len(word_hashes) - shingle_size + 1, 1), np.uint64)
        for offset in range(min(shingle_size, len(word_hashes))):
            shingles *= GOLDEN
            shingles += word_hashes[offset : offset + len(shingles)]
        elements, counts = np.unique(shingles, return_counts=True)
        yield WeightedSet(elements, 1 + np.log(counts))


def weighted_jaccard(left: WeightedSet, right: WeightedSet) -> float:
    """Return the sum of element-wise minimum weights divided by the sum of maximum weights."""
    right_idx = right.elements[:-1].searchsorted(left.elements)
    intersection = np.minimum(left.weights, right.weights[right_idx]) @ (
        left.elements == right.elements[right_idx]
    )
    return intersection / (left.weights.sum() + right.weights.sum() - intersection)


def signature(weighted_set: WeightedSet, n_coordinates: int) -> np.ndarray:
    """Return a 16-bit hash of the minimum dart rank for each signature coordinate."""
    element_idx, weight_floor = ragged_indices(
        np.ceil(weighted_set.weights).astype(np.int64)
    )
    strip_hashes = nth_hash(weighted_set.elements[element_idx], weight_floor)
    weight_limits = (weighted_set.weights[element_idx] - weight_floor) * (
        1 << _HEIGHT_BITS
    )
    # This rank range fills every coordinate for most documents; the rest need more iterations.
    rank_span = math.ceil(
        n_coordinates * (math.log(n_coordinates) + 2) / weighted_set.weights.sum()
    )
    min_ranks = np.full(n_coordinates, _NO_HIT)
    for start in itertools.count(0, rank_span):
        cell_hashes = nth_hash(
            strip_hashes[:, None], np.arange(start, start + rank_span)
        ).ravel()
        cell_idx, dart_idx = ragged_indices(_DART_COUNT_CDF.searchsorted(cell_hashes))
        darts = nth_hash(cell_hashes[cell_idx], dart_idx).view(np.int64)
        strip_idx, rank_offset = np.divmod(cell_idx, rank_span)
        ranks = (start + rank_offset) << _TIME_BITS | darts & ((1 << _TIME_BITS) - 1)
        ranks[
            darts >> _TIME_BITS & ((1 << _HEIGHT_BITS) - 1) >= weight_limits[strip_idx]
        ] = _NO_HIT
        coordinate_hashes = darts >> (_TIME_BITS + _HEIGHT_BITS) & (
            (1 << _COORDINATE_BITS) - 1
        )
        np.minimum.at(
            min_ranks, coordinate_hashes * n_coordinates >> _COORDINATE_BITS, ranks
        )
        if min_ranks.max() < _NO_HIT:
            return mix64(min_ranks.view(np.uint64)).astype("<u2")
