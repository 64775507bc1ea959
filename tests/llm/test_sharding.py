from collections import Counter

import pytest

from tests.llm.corpora import (
    row_multiset,
    documents,
    executed_plan,
    keeps_clashing_columns,
    records,
    with_clashing_columns,
)
from wardcast.llm.sharding import (
    assign_shards,
    build_lookup_table,
    shard_names,
    write_shards,
)


def slot_owners(shards: list[str]) -> list[str]:
    return [shards[index] for index in build_lookup_table(shards)]


def test_slot_assignment_is_balanced_and_order_independent():
    table = slot_owners(shard_names(50))
    assert set(Counter(table).values()) == {1310, 1311}
    assert slot_owners(shard_names(50)[::-1]) == table


def test_adding_a_shard_rebalances_with_few_extra_reassignments():
    before = slot_owners(shard_names(50))
    after = slot_owners(shard_names(51))
    reassigned = [new for old, new in zip(before, after) if old != new]
    assert reassigned.count("shard-00050") == 1285 and len(reassigned) < 1.5 * 1285


@pytest.mark.parametrize(("shards", "n_slots"), [([], 7), (["a", "a"], 7), (["a"], 8)])
def test_rejects_invalid_config(shards, n_slots):
    with pytest.raises(ValueError):
        build_lookup_table(shards, n_slots)


def test_rows_are_sharded_evenly_without_shuffle_or_data_loss(spark, out):
    rows = [
        *((n, "text") for n in range(2000)),
        (None, None),
        (None, ""),
        (7, "x" * 500_000),
    ]
    docs = with_clashing_columns(documents(spark, rows)).selectExpr("*", "1 as shard")
    sharded_df = assign_shards(docs, shard_names(4))
    plan = executed_plan(sharded_df)
    assert (
        "BroadcastHashJoin" in plan
        and "partitioning(" not in plan
        and "Python" not in plan
    )

    written = records(write_shards(sharded_df, out))
    assert row_multiset(written, "doc_id", "text") == Counter(
        rows
    ) and keeps_clashing_columns(written)
    assert len(row_multiset(written, "doc_id", "shard")) == 2001
    assert row_multiset(written, "shard") == pytest.approx(
        {(x,): 500 for x in shard_names(4)}, rel=0.15
    )


def test_empty_input_writes_no_rows(spark, out):
    assert write_shards(assign_shards(documents(spark, []), ["only"]), out).count() == 0
