import itertools
import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import (
    row_multiset,
    documents,
    executed_plan,
    keeps_clashing_columns,
    records,
    with_clashing_columns,
)
from wardcast.llm import mixing
from wardcast.llm.mixing import (
    MixtureConfig,
    mix_sources,
    poisson_quantile,
    repetition_rates,
)
from wardcast.session import create_small_dataframe

SKEWED = [(n, "text", None, "hot" if n < 3600 else "small") for n in range(4000)]


def test_poisson_quantile_inverts_cdf(spark):
    def reference_quantile(probability: float, mean: float) -> int:
        pmf = (
            math.exp(k * math.log(mean) - mean - math.lgamma(k + 1))
            for k in range(9999)
        )
        return next(
            k for k, cdf in enumerate(itertools.accumulate(pmf)) if cdf > probability
        )

    cases = list(
        itertools.product((1e-9, 0.2, 0.5, 0.97, 0.999999), (0.01, 1.0, 3.7, 2000.0))
    )
    df = create_small_dataframe(
        spark, [{"u": u, "mean": m} for u, m in cases], "u double, mean double"
    )
    actual = df.select("*", poisson_quantile(F.col("u"), F.col("mean"))).collect()
    assert sorted(actual) == [(*case, reference_quantile(*case)) for case in cases]


def test_default_weights_are_square_roots_of_sizes(spark):
    rates = dict(repetition_rates(documents(spark, SKEWED)).collect())
    assert rates == pytest.approx(
        {"hot": 0.75 * 4000 / 3600, "small": 0.25 * 4000 / 400}
    )


def test_sources_are_sampled_by_weight_in_deterministic_order(spark, monkeypatch):
    docs = documents(spark, SKEWED)
    config = MixtureConfig({"hot": 1, "small": 3}, epochs=2)
    mixed_df = mix_sources(docs, config)
    rows = records(mixed_df)
    assert row_multiset(rows, "source") == pytest.approx(
        {("hot",): 2000, ("small",): 6000}, rel=0.07
    )
    assert row_multiset(rows[:800], "source")["hot",] == pytest.approx(200, rel=0.25)
    assert max(row_multiset(rows, "doc_id", "copy").values()) == 1
    assert "Python" not in executed_plan(mixed_df)

    monkeypatch.setattr(mixing, "MAX_BROADCAST_BYTES", 0)
    assert records(mix_sources(docs.repartition(5), config)) == rows


def test_handles_edge_case_rows(spark):
    rows = [
        (1, "a", None, None),
        (None, None, None, None),
        (2, "x" * 200_000, None, "long"),
        (3, "twice", None, "long"),
        (3, "twice", None, "long"),
        (4, "b", None, "unlisted"),
    ]
    config = MixtureConfig(
        {None: 1, "long": 1, "absent": 5}, unit="documents", epochs=10
    )
    mixed_rows = records(
        mix_sources(with_clashing_columns(documents(spark, rows)), config)
    )
    assert {row["doc_id"] for row in mixed_rows} == {1, None, 2, 3}
    assert row_multiset(mixed_rows, "doc_id", "copy")[
        3, 1
    ] == 2 and keeps_clashing_columns(mixed_rows)


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_input_without_text_returns_no_rows(spark, rows):
    assert mix_sources(documents(spark, rows)).count() == 0


def test_rejects_negative_weights():
    with pytest.raises(ValueError, match="not negative"):
        MixtureConfig({"web": -1})


def test_heavily_duplicated_rows_are_spread_across_partitions(spark, setting):
    setting("spark.sql.shuffle.partitions", "16")
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    docs = spark.range(0, 8000, 1, 16).selectExpr(
        "1 as doc_id", "'again' as text", "'a' as source"
    )
    mixed_df = mix_sources(docs, MixtureConfig(epochs=3))
    rows = mixed_df.selectExpr("copy", "spark_partition_id() as task").collect()
    first_copy_counts = Counter(row.task for row in rows if row["copy"] == 1)
    assert first_copy_counts.total() == 8000 and max(first_copy_counts.values()) < 8000
