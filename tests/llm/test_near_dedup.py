import itertools
import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import (
    row_multiset,
    documents,
    apply_random_edits,
    reference_components,
    records,
    with_clashing_columns,
    words,
)
from wardcast.llm.dart_minhash import (
    WeightedSet,
    shingle_sets,
    signature,
    weighted_jaccard,
)
from wardcast.llm.near_dedup import NearDedupConfig, find_near_duplicates


def weights(text: str | None) -> dict:
    tokens = (text or "").lower().split()
    counts = Counter(tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, 1)))
    return {shingle: 1 + math.log(count) for shingle, count in counts.items()}


def similarity(left: dict, right: dict) -> float:
    overlap = sum(
        min(left[shingle], right[shingle]) for shingle in left.keys() & right.keys()
    )
    return overlap and overlap / (sum(left.values()) + sum(right.values()) - overlap)


def make_corpus() -> list[tuple]:
    """Build loose and tight clusters, a chain with dissimilar ends, and shared-prefix texts."""
    rng, texts = random.Random(5), []
    for size, max_edits in ((40, 1), (25, 5), (3, 4), (2, 3), (2, 6)):
        original = words(rng, 150)
        texts += [
            apply_random_edits(rng, original, rng.randint(0, max_edits))
            for _ in range(size)
        ]
    texts.append(words(rng, 150))
    for _ in range(8):
        texts.append(apply_random_edits(rng, texts[-1], 2))
    passage = words(rng, 100)
    long_doc = words(rng, 60_000)
    texts += [passage + words(rng, rng.randint(10, 30)) for _ in range(20)]
    texts += [
        long_doc,
        apply_random_edits(rng, long_doc, 100),
        passage * 2,
        passage * 3,
    ]
    rng.shuffle(texts)
    edge_cases = [None, "", " \n", "Two words", "two\tWORDS", "two other words"]
    return list(enumerate([*edge_cases, *map(" ".join, texts)]))


@pytest.mark.parametrize("size", [1, 30, 20_000])
def test_signature_match_rate_approximates_weighted_jaccard(size):
    rng = np.random.default_rng(size)
    elements = np.arange(size, dtype=np.uint64)
    left, right = (WeightedSet(elements, rng.uniform(0.1, 4, size)) for _ in range(2))
    match_rate = np.mean(signature(left, 4096) == signature(right, 4096))
    assert match_rate == pytest.approx(weighted_jaccard(left, right), abs=0.03)


def test_hashing_shingles_preserves_similarity():
    texts = ["a b c d e a b c d e f", "A b c d e f g", "a b"]
    sets = list(shingle_sets(pa.array(texts), 5))
    for i, j in itertools.product(range(3), repeat=2):
        expected = similarity(weights(texts[i]), weights(texts[j]))
        assert weighted_jaccard(sets[i], sets[j]) == pytest.approx(expected)


@pytest.mark.parametrize("tile_rows", [256, 3])
def test_clusters_match_brute_force(spark, tile_rows):
    rows = make_corpus()
    sets = {doc_id: weights(text) for doc_id, text in rows}
    pairs = itertools.combinations(sets, 2)
    clusters = reference_components(
        sets, (x for x in pairs if similarity(*map(sets.get, x)) >= 0.8)
    )
    rows += [rows[10], (None, rows[20][1])]
    clusters[None] = clusters[20]
    sizes = Counter(clusters[doc_id] for doc_id, _ in rows)

    docs = with_clashing_columns(documents(spark, rows))
    result = find_near_duplicates(docs, NearDedupConfig(tile_rows=tile_rows))
    assert row_multiset(records(result), *result.columns) == Counter(
        (doc_id, clusters[doc_id], sizes[clusters[doc_id]], doc_id == clusters[doc_id])
        for doc_id, _ in rows
    )
