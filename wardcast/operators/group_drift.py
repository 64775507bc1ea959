"""Per-group drift metrics for high-cardinality keys.

Aggregating to value counts saves nothing for groups of a few hundred rows. These groups are
shuffled once with all their features and compared in NumPy; only oversized groups use value counts.
"""

from collections.abc import Sequence
from datetime import date

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from wardcast.functions.sql import day
from wardcast.functions.stability import BINS, EDGE_TOLERANCE, SMOOTHING
from wardcast.operators.drift import BOTH_SIDES, Comparison
from wardcast.operators.series import split_by_group_size

_DRIFT_METRICS_SCHEMA = "feature string, n_baseline bigint, n_current bigint, psi double, ks_statistic double"


def _population_stability_index(baseline: np.ndarray, current: np.ndarray) -> float:
    lower_idx, remainder = np.divmod(np.arange(BINS + 1) * (len(baseline) - 1), BINS)
    lower = baseline[lower_idx]
    upper = baseline[lower_idx + (remainder > 0)]
    edges = np.unique(lower + (upper - lower) * (remainder / BINS))
    if len(edges) < 3:
        return 0.0

    def compute_bin_proportions(values: np.ndarray) -> np.ndarray:
        offsets = values.searchsorted(edges - EDGE_TOLERANCE)
        offsets[-1] = values.searchsorted(edges[-1] + EDGE_TOLERANCE, "right")
        return (offsets[1:] - offsets[:-1] + SMOOTHING) / (
            len(values) + SMOOTHING * (len(edges) - 1)
        )

    expected = compute_bin_proportions(baseline)
    actual = compute_bin_proportions(current)
    return float((actual - expected) @ np.log(actual / expected))


def _ks_distance(baseline: np.ndarray, current: np.ndarray) -> float:
    values = np.concatenate([baseline, current])
    baseline_cdf, current_cdf = (
        sample.searchsorted(values, "right") / len(sample)
        for sample in (baseline, current)
    )
    return float(np.abs(baseline_cdf - current_cdf).max())


def _compute_drift_metrics(values: np.ndarray, is_baseline: np.ndarray) -> dict:
    is_valid = ~np.isnan(values)
    baseline = np.sort(values[is_valid & is_baseline])
    current = np.sort(values[is_valid & ~is_baseline])
    has_both_samples = len(baseline) and len(current)
    return {
        "n_baseline": len(baseline),
        "n_current": len(current),
        "psi": (
            _population_stability_index(baseline, current)
            if has_both_samples
            else np.nan
        ),
        "ks_statistic": _ks_distance(baseline, current) if has_both_samples else np.nan,
    }


def compute_group_drift(
    df: DataFrame, key: str, features: Sequence[str], start_date: date
) -> DataFrame:
    """Compute feature drift per group from ``start_date`` on, with earlier values as the baseline.

    A group's feature is included only if it has values in both periods.
    """

    def compute_group_metrics(group: pa.Table) -> pa.Table:
        key_value = group[key][0].as_py()
        is_baseline = group["is_baseline"].to_numpy()
        return pa.Table.from_pylist(
            [
                {
                    key: key_value,
                    "feature": feature,
                    **_compute_drift_metrics(group[feature].to_numpy(), is_baseline),
                }
                for feature in features
            ]
        )

    regular_df, oversized_df, _ = split_by_group_size(
        df.dropna(subset=[key, "date"]), [key]
    )
    flagged_df = regular_df.selectExpr(
        key, f"date < {day(start_date)} as is_baseline", *features
    )
    metrics_df = flagged_df.groupBy(key).applyInArrow(
        compute_group_metrics, f"{key} string, {_DRIFT_METRICS_SCHEMA}"
    )
    if oversized_df is not None:
        oversized_metrics_df = Comparison.across(
            oversized_df, features, start_date, [key]
        ).indexed()
        metrics_df = metrics_df.union(oversized_metrics_df.select(metrics_df.columns))
    return metrics_df.where(BOTH_SIDES)
