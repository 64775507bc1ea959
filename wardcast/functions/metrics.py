"""Forecast error metrics.

Errors are first aggregated into sums that are additive across groups and batches. Metrics are
derived from those sums, so one pass over the prediction/actual pairs supports every rollup.
"""

from wardcast.functions.sql import number
from wardcast.settings import UNDERPREDICTION_PENALTY

METRICS = ("asymmetric_rmse", "rmse", "mae", "underprediction_rate")
ERROR_SUM_COLUMNS = (
    "n_samples",
    "n_under",
    "weighted_error",
    "squared_error",
    "absolute_error",
)


def error_sums(
    predicted: str = "y_pred",
    actual: str = "y_true",
    penalty: float = UNDERPREDICTION_PENALTY,
) -> dict[str, str]:
    """Build additive error aggregates, ignoring rows with a null prediction or actual."""
    error = f"({predicted} - {actual})"
    return {
        "n_samples": f"count({error})",
        "n_under": f"count_if({error} < 0)",
        "weighted_error": f"sum(if({error} < 0, {number(penalty)}, 1) * ({error} * {error}))",
        "squared_error": f"sum({error} * {error})",
        "absolute_error": f"sum(abs({error}))",
    }


def _metrics_from_sums(sums: dict[str, str]) -> dict[str, str]:
    count = sums["n_samples"]
    return {
        "n_samples": count,
        "asymmetric_rmse": f"sqrt(try_divide({sums['weighted_error']}, {count}))",
        "rmse": f"sqrt(try_divide({sums['squared_error']}, {count}))",
        "mae": f"try_divide({sums['absolute_error']}, {count})",
        "underprediction_rate": f"try_divide({sums['n_under']}, {count})",
    }


def error_metrics(
    predicted: str = "y_pred",
    actual: str = "y_true",
    penalty: float = UNDERPREDICTION_PENALTY,
) -> dict[str, str]:
    """Build aggregates for the sample count and error metrics over prediction/actual pairs."""
    return _metrics_from_sums(error_sums(predicted, actual, penalty))


def pooled_metrics(window: str | None = None) -> dict[str, str]:
    """Roll up ``error_sums`` rows into the sample count and metrics, optionally over a window."""
    over_clause = f" over ({window})" if window else ""
    return _metrics_from_sums(
        {name: f"sum({name}){over_clause}" for name in ERROR_SUM_COLUMNS}
    )


def relative_change(before: str, after: str) -> str:
    """Return the signed change relative to ``abs(before)``; any change from zero is infinite."""
    return (
        f"(case when {before} <> 0 then ({after} - {before}) / abs({before}) "
        f"when {after} = {before} then 0 when {after} <> {before} then double('inf') end)"
    )


def improvement_percent(naive_error: str, model_error: str) -> str:
    """Return the percentage error reduction over the naive forecast; 0 if ``naive_error`` is 0."""
    return (
        f"(case when {model_error} is null then null when {naive_error} = 0 then 0 "
        f"else 100 * ({naive_error} - {model_error}) / {naive_error} end)"
    )
