import random

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.corpora import executed_plan, reference_components
from wardcast.llm.arrays import iter_index_pairs, hash_words, slices_by_weight
from wardcast.llm.bloom import BloomFilter
from wardcast.llm.components import connected_components
from wardcast.llm.tiles import replicate_across_tiles
from wardcast.session import create_small_dataframe


@given(st.lists(st.text("ab\0é \t\n", max_size=60), max_size=8))
def test_hashes_are_equal_iff_words_are_equal(texts):
    hashes, text_indices = hash_words(pa.array(["skipped", *texts])[1:])
    expected = [
        (index, word) for index, text in enumerate(texts) for word in text.split()
    ]
    assert text_indices.tolist() == [index for index, _ in expected]
    pairs = set(zip(hashes.tolist(), (word for _, word in expected)))
    assert (
        len(pairs) == len(set(hashes.tolist())) == len({word for _, word in expected})
    )


def test_slices_respect_weight_limit_and_cover_all_items():
    assert list(slices_by_weight(np.array([2, 2, 9, 0, 4]), 4)) == [
        slice(0, 2),
        slice(2, 3),
        slice(3, 5),
    ]


def test_index_pairs_are_yielded_in_bounded_blocks():
    blocks = list(iter_index_pairs(np.full(400, 400)))
    assert len(blocks) > 1
    assert np.array_equal(np.hstack(blocks), np.triu_indices(400, 1))


def test_bloom_filter_finds_all_duplicates_with_few_false_positives(spark):
    keys_df = (
        spark.range(5000)
        .union(spark.range(100))
        .union(spark.range(600).selectExpr("id % 20"))
    )
    bloom_filter = BloomFilter.of_repeats(keys_df, F.col("id"))
    candidates_df, unique_df = bloom_filter.split(spark.range(5000), F.col("id"))
    candidate_ids = {row.id for row in candidates_df.collect()}
    assert candidate_ids >= set(range(100)) and len(candidate_ids) < 200
    assert unique_df.count() == 5000 - len(candidate_ids)
    assert "BroadcastHashJoin" in executed_plan(unique_df)


def test_connected_components_of_long_chain_and_star_graph(spark):
    chain = random.Random(1).sample(range(60), 60)
    edges = [
        *zip(chain, chain[1:]),
        *((500, leaf) for leaf in range(100, 200)),
        (7, 7),
        (9, 9),
    ]
    edges_df = create_small_dataframe(
        spark, [{"a": a, "b": b} for a, b in edges], "a long, b long"
    )
    expected = reference_components({node for edge in edges for node in edge}, edges)
    assert sorted(connected_components(edges_df).collect()) == sorted(
        (node, component_id)
        for node, component_id in expected.items()
        if node != component_id
    )


def test_skewed_group_tiles_are_small_and_cover_each_required_pair_once(spark):
    members_df = spark.range(300).selectExpr("id div 280 as group", "id as member")
    tiles = {}
    for row in replicate_across_tiles(members_df, F.col("member") < 50, 20).collect():
        tiles.setdefault(row.tile, []).append(row)
    pairs = [
        (a.member, b.member)
        for rows in tiles.values()
        for a in rows
        for b in rows
        if a.seeks and b.hosts
    ]
    assert sorted(pairs) == [(a, b) for a in range(50) for b in range(280)]
    assert max(map(len, tiles.values())) < 70
