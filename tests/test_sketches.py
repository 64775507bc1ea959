"""Test that approximate checks match the exact results within their stated error bounds."""

from datetime import date

import numpy as np
import pandas as pd
import pytest

from tests.comparison import connect
from wardcast.columns import MEASURES
from wardcast.plans import predictions


def baseline_values(data_dir: str) -> dict[str, np.ndarray]:
    daily = pd.read_parquet(f"{data_dir}/capacity_daily.parquet").dropna(
        subset=["date"]
    )
    return {
        name: np.sort(daily[daily["date"] < date(2024, 6, 1)][name].dropna())
        for name in MEASURES
    }


def exact_ks(left: np.ndarray, right: np.ndarray) -> float:
    points = np.concatenate([left, right])
    cdfs = [
        np.searchsorted(np.sort(sample), points, "right") / len(sample)
        for sample in (left, right)
    ]
    return np.abs(cdfs[0] - cdfs[1]).max()


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_dead_prediction_estimates_are_within_error_bounds(spark, data_dir):
    forecasts = pd.read_parquet(f"{data_dir}/forecasts.parquet").dropna(
        subset=["y_pred"]
    )
    month = forecasts["forecast_date"].map(lambda day: day.replace(day=1))
    groups = dict(list(forecasts.groupby(["model_version", month])["y_pred"]))
    rows = predictions.approx_dead_predictions(spark, data_dir).collect()
    assert {row[:2] for row in rows} == set(groups) and any(row.dead for row in rows)
    for row in rows:
        frequencies = (groups[row[:2]] + 0.0).value_counts(normalize=True)
        assert row.total_predictions == len(groups[row[:2]])
        assert (
            abs(row.unique_estimate - len(frequencies)) <= 0.05 * len(frequencies) + 2
        )
        assert row.identical_estimate == pytest.approx(frequencies.max(), abs=0.01)
        assert (
            row.dead == (row.identical_estimate >= 0.5) == (row.stuck_value is not None)
        )
        assert not row.dead or frequencies[row.stuck_value] >= 0.49


@pytest.mark.parametrize(
    "job",
    [predictions.approx_dead_predictions],
)
def test_empty_input_returns_no_rows(spark, empty_dir, job):
    assert job(spark, empty_dir).isEmpty()
