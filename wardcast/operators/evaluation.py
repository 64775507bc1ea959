"""Forecast evaluation: join predictions to actuals, compute sliced metrics and rank candidates."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from wardcast.columns import DAY_KEY, HORIZONS
from wardcast.functions.metrics import error_metrics, error_sums, pooled_metrics
from wardcast.functions.sql import array, derive, aliased_columns, text
from wardcast.operators.distributions import add_cumulative_weights, quantile_edges
from wardcast.operators.features import target_name
from wardcast.operators.feed import get_daily_measure
from wardcast.operators.keyed import lookup
from wardcast.operators.series import build_window_spec
from wardcast.session import materialize
from wardcast.settings import UNDERPREDICTION_PENALTY

# Slices with fewer samples than this are omitted because their metrics are unreliable.
MIN_SLICE_SAMPLES = 5

PAIR_SCHEMA = (
    "row_id bigint, horizon int, state string, date date, y_true double, y_pred double"
)


def join_occupancy(
    forecasts_df: DataFrame,
    daily_df: DataFrame,
    date_col: str = "target_date",
    output_col: str = "y_true",
) -> DataFrame:
    """Join the actual occupancy on state and ``date_col``, dropping unmatched forecasts."""
    actuals_df = get_daily_measure(daily_df, name=output_col).where(
        f"{output_col} is not null"
    )
    return lookup(
        forecasts_df,
        actuals_df.withColumnRenamed("date", date_col),
        ["state", date_col],
    )


def explode_predictions(
    predictions_df: DataFrame, horizons: Sequence[int], keep_cols: Sequence[str]
) -> DataFrame:
    """Explode ``predictions`` into rows of ``keep_cols``, ``index``, ``y_pred`` and ``horizon``."""
    # With an inner explode, Spark would add an empty-array filter and run the model twice.
    exploded_df = predictions_df.selectExpr(
        *keep_cols, "posexplode_outer(predictions) as (index, y_pred)"
    )
    return derive(exploded_df, horizon=f"{array(map(str, horizons))}[index]")


def build_horizon_pairs(
    predictions_df: DataFrame,
    horizons: Sequence[int] = HORIZONS,
    keep_cols: Sequence[str] = DAY_KEY,
) -> DataFrame:
    """Unpivot targets and ``predictions`` into ``y_true`` and ``y_pred`` per row and horizon."""
    actuals_expr = f"{array(map(target_name, horizons))} as actuals"
    pairs_df = explode_predictions(
        predictions_df, horizons, ["row_id", *keep_cols, actuals_expr]
    )
    return pairs_df.selectExpr(
        "row_id", "horizon", *keep_cols, "actuals[index] as y_true", "y_pred"
    )


def metrics_by_slices(
    pairs_df: DataFrame,
    group_cols: Sequence[str],
    dimensions: Mapping[str, str],
    penalty: float = UNDERPREDICTION_PENALTY,
) -> DataFrame:
    """Compute error metrics for each non-null value of each dimension in a single aggregation."""
    slices = {f"by_{name}": sql for name, sql in dimensions.items()}
    grouped = derive(pairs_df, slices).groupingSets(
        [[*group_cols, column] for column in slices], *group_cols, *slices
    )
    metrics = error_metrics(penalty=penalty)
    when_clauses = " ".join(
        f"when by_{name} is not null then {text(name)}" for name in dimensions
    )
    return (
        grouped.agg(*aliased_columns(metrics))
        .selectExpr(
            *group_cols,
            f"case {when_clauses} end as dimension",
            f"coalesce({', '.join(f'string({column})' for column in slices)}) as slice_value",
            *metrics,
        )
        .where(f"slice_value is not null and n_samples >= {MIN_SLICE_SAMPLES}")
    )


def metrics_by_quantile(
    pairs_df: DataFrame,
    group_cols: Sequence[str],
    value_col: str = "y_true",
    bins: int = 4,
    penalty: float = UNDERPREDICTION_PENALTY,
) -> DataFrame:
    """Compute metrics per quantile bin ``[low, high)`` of ``value_col``, excluding its maximum."""
    values_df = derive(pairs_df, value=f"double({value_col})").where(
        "value is not null"
    )
    sums_df = materialize(
        values_df.groupBy(*group_cols, "value").agg(
            *aliased_columns(error_sums(penalty=penalty))
        )
    )
    edges_df = (
        add_cumulative_weights(sums_df, group_cols, ["n_samples"])
        .groupBy(*group_cols)
        .agg(*aliased_columns(edges=quantile_edges(bins, "n_samples")))
    )
    binned_df = derive(
        lookup(sums_df, edges_df, group_cols),
        bin_no="size(filter(edges, e -> e <= value)) - 1",
    )
    return (
        derive(binned_df, low="get(edges, bin_no)", high="get(edges, bin_no + 1)")
        .groupBy(*group_cols, "bin_no", "low", "high")
        .agg(*aliased_columns(pooled_metrics()))
        .where(f"high is not null and n_samples >= {MIN_SLICE_SAMPLES}")
    )


def rank_candidates(
    metrics_df: DataFrame,
    group_cols: Sequence[str],
    candidate_col: str,
    primary_metric: str = "asymmetric_rmse",
    lower_is_better: bool = True,
) -> DataFrame:
    """Add a rank (``place``) and a ``best`` flag, given one metrics row per group and candidate."""
    direction = "asc" if lower_is_better else "desc"
    window = build_window_spec(
        group_cols, [f"{primary_metric} {direction} nulls last", candidate_col]
    )
    return derive(
        derive(metrics_df, place=f"row_number() over ({window})"), best="place = 1"
    )
