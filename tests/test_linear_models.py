from datetime import date

import numpy as np
import pandas as pd
import pytest

from tests import brute_force
from wardcast.models import linear
from wardcast.models.batches import add_up, map_matrices
from wardcast.models.linear import CrossProducts, LinearModel
from wardcast.session import create_small_dataframe


@pytest.fixture(scope="module")
def table(small_dir) -> pd.DataFrame:
    return brute_force.build_training_table(small_dir)


def pivot_by_horizon(pairs, column: str) -> np.ndarray:
    return pairs.pivot(index="row_id", columns="horizon", values=column).to_numpy()


def test_ridge_is_numerically_stable_with_large_offset(spark):
    df = spark.range(0, 500, 1, 4).selectExpr("1e9 + id as x", "3 * id + 2d as y")
    model = CrossProducts.of(df, ["x"], ["y"]).ridge(alpha=0)
    assert model.weights == [[pytest.approx(3, rel=1e-9)]]


def test_predict_imputes_nulls_and_reports_missing_columns(spark):
    model = LinearModel(["b", "a"], [1.0], [[2.0], [10.0]], fill_values={"a": 4.0})
    assert model.predict(
        create_small_dataframe(spark, [{"b": 3}], "a int, b int")
    ).first().predictions == [47]
    with pytest.raises(ValueError, match=r"\['a', 'b'\]"):
        model.predict(spark.range(1))


def test_tree_aggregation_sums_across_many_partitions(spark):
    pairs = spark.sparkContext.range(0, 70, 1, 35).map(
        lambda n: (n % 2, np.array([n, 1]))
    )
    totals = {key: list(value) for key, value in add_up(pairs, collect_from=1).items()}
    assert totals == {0: [sum(range(0, 70, 2)), 35], 1: [sum(range(1, 70, 2)), 35]}


def test_asymmetric_fit_scans_input_once_and_converges(spark, monkeypatch):
    x, noise = np.random.default_rng(0).normal(size=(2, 400))
    actuals = np.column_stack([2 * x + noise, noise**3])
    scans = []
    records = [{"x": a, "y": y, "z": z} for a, (y, z) in zip(x, actuals)]
    df = create_small_dataframe(
        spark, records, "x double, y double, z double"
    ).coalesce(2)
    monkeypatch.setattr(
        linear, "map_matrices", lambda *args: scans.append(1) or map_matrices(*args)
    )
    model, _ = linear.fit_asymmetric(df, ["x"], ["y", "z"], alpha=0, penalty=3)

    design_matrix = np.column_stack([np.ones(400), x])
    errors = design_matrix @ model.coefficients - actuals
    np.testing.assert_allclose(
        design_matrix.T @ (np.where(errors < 0, 3, 1) * errors), 0, atol=1e-6
    )
    assert len(scans) == 1
