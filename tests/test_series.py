from itertools import accumulate
from random import Random

import numpy as np
import pandas as pd
import pytest

from tests.comparison import assert_same_rows
from wardcast.operators import series as series_module
from wardcast.operators.chains import find_chain_roots
from wardcast.operators.distributions import summarise_counts, quantile, value_counts
from wardcast.operators.series import Series, lag, lead, trailing
from wardcast.session import create_small_dataframe

GROUP_SIZES = {"hot": 900, None: 300, "edge": 81, "full": 80, "single": 1}


@pytest.fixture(scope="module")
def groups() -> dict:
    rng = Random(5)
    return {
        key: [rng.randint(0, 50) for _ in range(size)]
        for key, size in GROUP_SIZES.items()
    }


@pytest.fixture
def rows(spark, groups):
    records = [
        {"key": key, "at": i, "x": x}
        for key, values in groups.items()
        for i, x in enumerate(values)
    ]
    return create_small_dataframe(spark, records, "key string, at int, x int")


@pytest.fixture(params=[10, 1], ids=["listed_groups", "too_many_to_list"])
def series(request, rows, tiny_groups, monkeypatch) -> Series:
    monkeypatch.setattr(series_module, "MAX_LISTED_GROUPS", request.param)
    return Series.of(rows, ["key"], ["at"])


def test_oversized_group_is_split_into_ranges(series):
    assert series.ordinary.where("key = 'hot' or key is null").isEmpty()
    sizes = [size for _, size in series.oversized.groupBy("_range").count().collect()]
    assert max(sizes) < GROUP_SIZES["hot"] / 3


def test_running_aggregates_accumulate_across_ranges(series, groups):
    actual_df = (
        series.numbered().running("sum", {"s": "x"}).running("max", {"m": "x"}).rows
    )
    columns = ["key", "position", "position_total", "s", "s_total", "m", "m_total"]
    expected = [
        (key, i + 1, len(values), running_sum, sum(values), running_max, max(values))
        for key, values in groups.items()
        for i, (running_sum, running_max) in enumerate(
            zip(accumulate(values), accumulate(values, max))
        )
    ]
    assert_same_rows(actual_df.select(columns).collect(), expected)


def test_window_functions_span_block_boundaries_after_filter(series, groups):
    functions = {
        "back": lag("x", 25),
        "ahead": lead("x", 3),
        "week": trailing("sum", "x", 7),
    }
    actual_df = (
        series.where("x % 2 = 0").nearby(functions).rows.select("key", *functions)
    )
    expected = []
    for key, values in groups.items():
        filtered = [x for x in values if x % 2 == 0]
        lags = [None] * 25 + filtered
        leads = filtered[3:] + [None] * 3
        for i in range(len(filtered)):
            expected.append(
                (key, lags[i], leads[i], sum(filtered[max(i - 6, 0) : i + 1]))
            )
    assert_same_rows(actual_df.collect(), expected)


def test_summary_statistics_are_numerically_stable_with_large_offset(
    spark, tiny_groups
):
    values = pd.Series(1e6 + np.random.default_rng(3).gamma(2, size=1000).round(2))
    counts = value_counts(
        create_small_dataframe(spark, [{"x": x} for x in values], "x double"), ["x"]
    )
    statistics = ["mean", "std", "median", "skew", "kurtosis"]
    actual = summarise_counts(
        counts, ["feature"], statistics, low=quantile(0.025), top=quantile(1)
    ).first()
    expected = [*values.agg(statistics), values.quantile(0.025), values.max()]
    assert actual[1:] == pytest.approx(expected, abs=1e-7)


def test_find_chain_roots_handles_deep_chains_and_high_fan_out(spark):
    parents = {0: None} | {node: node - 1 for node in range(1, 700)}
    parents |= {1000: None} | dict.fromkeys(range(1001, 1300), 1000)
    edges = [{"node": node, "parent": parent} for node, parent in parents.items()]
    actual_df = find_chain_roots(
        create_small_dataframe(spark, edges, "node bigint, parent bigint")
    )
    expected = [
        (node, 0, node) if node < 1000 else (node, 1000, int(node > 1000))
        for node in parents
    ]
    assert_same_rows(actual_df.collect(), expected)
