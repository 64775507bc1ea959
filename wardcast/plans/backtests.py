"""Backtests of historical forecasts against actual occupancy."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from wardcast.columns import HORIZONS, OCCUPANCY
from wardcast.functions.bounds import clamp_non_negative
from wardcast.functions.metrics import (
    error_metrics,
    error_sums,
    improvement_percent,
    pooled_metrics,
)
from wardcast.functions.sql import (
    array,
    day,
    derive,
    aliased_columns,
    number,
    struct,
    text,
)
from wardcast.functions.times import month_start, utc_day
from wardcast.operators import evaluation
from wardcast.operators.distributions import add_cumulative_weights, quantile
from wardcast.operators.expanding import expanding_quantiles
from wardcast.operators.features import build_state_histories, target_name, with_targets
from wardcast.operators.feed import (
    merge_snapshot_and_feed,
    get_daily_measure,
    snapshot_to_versions,
    parse_feed_rows,
)
from wardcast.operators.keyed import latest, lookup
from wardcast.plans.serving import load_serving_model, write_point_in_time_forecasts
from wardcast.session import materialize, resolve_output_folder, create_small_dataframe
from wardcast.settings import (
    MONITORING_START,
    SERVING_MODEL,
    UNDERPREDICTION_PENALTY,
    PromotionRules,
)
from wardcast.sources.inputs import read_table
from wardcast.sources.store import Table

SLICE_DIMENSIONS = {
    "state": "state",
    "day_of_week": "weekday(target_date)",
    "quarter": "quarter(target_date)",
}

PUBLISHED_PAIR_SCHEMA = (
    "run_date date, state string, horizon int, forecast_date date, target_date date, "
    "y_pred double, y_true double"
)

# Residuals within this tolerance of an interval bound count as covered, to allow for rounding.
INTERVAL_TOLERANCE = 1e-6


def _read_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "forecasts").where("y_pred is not null")


def _pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    daily = read_table(spark, data_dir, "capacity_daily")
    return evaluation.join_occupancy(_read_forecasts(spark, data_dir), daily)


def _metrics_by_horizon(pairs: DataFrame, penalty: float) -> DataFrame:
    group_keys = ["model_version", "horizon"]
    sums = pairs.groupBy(*group_keys).agg(*aliased_columns(error_sums(penalty=penalty)))
    pooled = derive(sums, horizon="explode(array(horizon, 0))").groupBy(*group_keys)
    return pooled.agg(*aliased_columns(pooled_metrics()))


def backtest_metrics_by_horizon(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    penalty: float = UNDERPREDICTION_PENALTY,
) -> DataFrame:
    """Write and return error metrics by model version and horizon; horizon 0 pools all horizons."""
    table = Table(spark, f"{resolve_output_folder(spark, output_dir)}/backtest_metrics")
    return table.replace(_metrics_by_horizon(_pairs(spark, data_dir), penalty)).read()


def published_forecast_backtest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_name: str = SERVING_MODEL,
    penalty: float = UNDERPREDICTION_PENALTY,
) -> DataFrame:
    """Publish point-in-time forecasts for each pull date and join them to actuals.

    Existing ``run_date`` partitions are left unchanged, except the latest, which may cover a
    partial day. Writes error metrics per horizon and returns the forecast/actual pairs.
    """
    output_path = resolve_output_folder(spark, output_dir)
    schema = StructType.fromDDL(PUBLISHED_PAIR_SCHEMA)
    daily, feed = (
        read_table(spark, data_dir, name)
        for name in ("capacity_daily", "capacity_feed")
    )
    pulls = read_table(spark, data_dir, "pulls")
    pull_dates = pulls.selectExpr(utc_day("pulled_at")).distinct().collect()
    model = load_serving_model(spark, data_dir, output_path, model_name)
    if not (model and pull_dates):
        return create_small_dataframe(spark, [], schema)

    table = Table(spark, f"{output_path}/forecasts_by_morning", "run_date")
    finalized_partitions = sorted(table.partitions())[:-1]
    versions = snapshot_to_versions(daily).unionByName(parse_feed_rows(feed))
    versions = derive(versions, known_on=utc_day("received_at"))
    run_dates = [
        run_date
        for (run_date,) in pull_dates
        if str(run_date) not in finalized_partitions
    ]
    write_point_in_time_forecasts(table, model, versions, run_dates)

    actuals = merge_snapshot_and_feed(daily, feed, [OCCUPANCY]).selectExpr(
        "state", "date as target_date", f"{OCCUPANCY} as y_true"
    )
    pairs = materialize(table.read().join(actuals, ["state", "target_date"], "left"))
    Table(spark, f"{output_path}/published_metrics").replace(
        _metrics_by_horizon(pairs, penalty)
    )
    return pairs.select(schema.names)


def backtest_error_trend(
    spark: SparkSession,
    data_dir: str,
    max_underprediction_rate: float = PromotionRules.max_underprediction_rate,
) -> DataFrame:
    """Compute daily and rolling 7-day error metrics per model version to detect degradation."""
    grouped = _pairs(spark, data_dir).groupBy("model_version", "target_date")
    daily_metrics = grouped.agg(*aliased_columns(error_sums() | error_metrics()))
    rolling_metrics = pooled_metrics(
        "partition by model_version order by unix_date(target_date) range 6 preceding"
    )
    metric_cols = ("n_samples", "asymmetric_rmse", "underprediction_rate")
    trend = daily_metrics.select(
        "model_version",
        "target_date",
        *metric_cols,
        *aliased_columns({f"{name}_7d": rolling_metrics[name] for name in metric_cols}),
    )
    is_breached = f"underprediction_rate_7d > {number(max_underprediction_rate)}"
    return derive(trend, guardrail_breached=is_breached)


def backtest_promotion_check(
    spark: SparkSession,
    data_dir: str,
    max_underprediction_rate: float = PromotionRules.max_underprediction_rate,
) -> DataFrame:
    """Check each model version's live forecasts against the promotion criteria.

    A version must beat the persistence baseline on the same samples and stay within the
    underprediction guardrail.
    """
    daily = read_table(spark, data_dir, "capacity_daily")
    samples = evaluation.join_occupancy(
        _pairs(spark, data_dir), daily, "forecast_date", "y_naive"
    )
    metrics = error_metrics()
    naive_rmse = error_metrics("y_naive")["asymmetric_rmse"]
    threshold = number(max_underprediction_rate)
    summary = samples.groupBy("model_version").agg(
        *aliased_columns(
            n_samples=metrics["n_samples"],
            model_asymmetric_rmse=metrics["asymmetric_rmse"],
            naive_asymmetric_rmse=naive_rmse,
            improvement_pct=improvement_percent(naive_rmse, metrics["asymmetric_rmse"]),
            underprediction_rate=metrics["underprediction_rate"],
            margin=f"{threshold} - {metrics['underprediction_rate']}",
            beats_naive=f"{metrics['asymmetric_rmse']} < {naive_rmse}",
            under_rate_ok=f"{metrics['underprediction_rate']} <= {threshold}",
        )
    )
    return derive(
        summary, decision="if(beats_naive and under_rate_ok, 'PROMOTED', 'BLOCKED')"
    )


def naive_baselines_by_horizon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-horizon errors for the persistence (same-day) and proxy (next-day) baselines."""
    history = build_state_histories(
        read_table(spark, data_dir, "capacity_daily"), [OCCUPANCY]
    )
    targets = {horizon: target_name(horizon) for horizon in HORIZONS}
    labeled_df = with_targets(history, OCCUPANCY, targets).rows.where(
        f"{OCCUPANCY} is not null"
    )
    baselines = {"persistence": OCCUPANCY, "proxy": targets[1]}
    samples = labeled_df.selectExpr(
        *baselines.values(), f"posexplode({array(targets.values())}) as (index, y_true)"
    )
    results = array(
        struct(
            {
                "baseline": text(name),
                "horizon": "index + 1",
                **error_metrics(prediction_col),
            }
        )
        for name, prediction_col in baselines.items()
    )
    return (
        samples.groupBy("index")
        .agg(*aliased_columns(results=results))
        .selectExpr("inline(results)")
    )


def slice_metrics(
    spark: SparkSession, data_dir: str, penalty: float = UNDERPREDICTION_PENALTY
) -> DataFrame:
    """Compute each model version's error metrics by state, by weekday and by quarter."""
    pairs = _pairs(spark, data_dir)
    return evaluation.metrics_by_slices(
        pairs, ["model_version"], SLICE_DIMENSIONS, penalty
    )


def slice_metrics_by_quantile(
    spark: SparkSession,
    data_dir: str,
    bins: int = 4,
    penalty: float = UNDERPREDICTION_PENALTY,
) -> DataFrame:
    """Compute each model version's error metrics by quantile of actual occupancy."""
    pairs = _pairs(spark, data_dir)
    return evaluation.metrics_by_quantile(
        pairs, ["model_version"], "y_true", bins, penalty
    )


def model_ranking(
    spark: SparkSession,
    data_dir: str,
    primary_metric: str = "asymmetric_rmse",
    lower_is_better: bool = True,
) -> DataFrame:
    """Rank each month's model versions, using only the samples that all of them forecast."""
    sample_keys = ["state", "forecast_date", "target_date"]
    forecasts = _read_forecasts(spark, data_dir)
    latest_forecasts = latest(
        forecasts, [*sample_keys, "model_version"], ["written_at", "y_pred"]
    )
    actuals = get_daily_measure(
        read_table(spark, data_dir, "capacity_daily"), name="y_true"
    )
    # Deduplication removed the key skew, so the actuals, join and window share one partitioning.
    actuals = actuals.withColumnRenamed("date", "target_date").where(
        "y_true is not null"
    )
    pairs = derive(
        latest_forecasts.join(actuals, ["state", "target_date"]),
        month=month_start("forecast_date"),
        n_rivals=f"count(1) over (partition by {', '.join(sample_keys)})",
    )
    # Group by each sample's version count so the common-sample filter runs on a few rows per month.
    metrics = pairs.groupBy("month", "model_version", "n_rivals").agg(
        *aliased_columns(error_metrics())
    )
    candidates = derive(
        metrics,
        n_candidates="size(collect_set(model_version) over (partition by month))",
    )
    common_metrics = candidates.where("n_rivals = n_candidates").drop(
        "n_rivals", "n_candidates"
    )
    return evaluation.rank_candidates(
        common_metrics, ["month"], "model_version", primary_metric, lower_is_better
    )


def forecast_interval_calibration(
    spark: SparkSession,
    data_dir: str,
    level: float = 0.95,
    holdout_start: date = MONITORING_START,
) -> DataFrame:
    """Calibrate prediction intervals on earlier residuals and measure their holdout coverage."""
    group_keys = ["model_version", "horizon"]
    is_holdout = f"target_date >= {day(holdout_start)}"
    residuals = materialize(
        derive(_pairs(spark, data_dir), value="y_true - y_pred")
        .groupBy(*group_keys, "value")
        .agg(
            *aliased_columns(
                n=f"count_if(not {is_holdout})", n_later=f"count_if({is_holdout})"
            )
        )
    )
    offset_exprs = aliased_columns(
        low_offset=quantile((1 - level) / 2), high_offset=quantile((1 + level) / 2)
    )
    offsets = (
        add_cumulative_weights(residuals.where("n > 0"), group_keys)
        .groupBy(*group_keys)
        .agg(*offset_exprs)
    )
    tolerance = number(INTERVAL_TOLERANCE)
    agg_exprs = aliased_columns(
        n_calibration="sum(n)",
        low_offset="max(low_offset)",
        high_offset="max(high_offset)",
        n_checked="sum(n_later)",
        n_below=f"sum(if(value < low_offset - {tolerance}, n_later, 0))",
        n_above=f"sum(if(value > high_offset + {tolerance}, n_later, 0))",
    )
    summary = (
        lookup(residuals, offsets, group_keys).groupBy(*group_keys).agg(*agg_exprs)
    )
    return derive(
        summary, coverage="try_divide(n_checked - n_below - n_above, n_checked)"
    )


def forecast_uncertainty_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    level: float = 0.95,
) -> DataFrame:
    """Write and return forecasts with prediction intervals from residuals known at forecast time.

    Residuals are pooled across states for each model version and horizon; ``n_past`` counts them.
    """
    if not 0 <= level <= 1:
        raise ValueError("level must be between 0 and 1")
    group_keys = ["model_version", "horizon"]
    forecast_keys = ["model_version", "state", "forecast_date", "horizon"]
    latest_forecasts = latest(
        _read_forecasts(spark, data_dir), forecast_keys, ["written_at", "y_pred"]
    )
    forecasts = materialize(
        latest_forecasts.selectExpr(
            *forecast_keys, "target_date", f"{clamp_non_negative('y_pred')} as y_pred"
        )
    )
    pairs = evaluation.join_occupancy(
        forecasts, read_table(spark, data_dir, "capacity_daily")
    )
    offsets = expanding_quantiles(
        pairs.selectExpr(*group_keys, "target_date as day", "y_true - y_pred as value"),
        forecasts.selectExpr(*group_keys, "forecast_date as day").distinct(),
        group_keys,
        {"low": (1 - level) / 2, "high": (1 + level) / 2},
    ).withColumnRenamed("cutoff", "forecast_date")
    intervals = lookup(
        forecasts, offsets, [*group_keys, "forecast_date"], "left"
    ).selectExpr(
        *forecasts.columns,
        "coalesce(n_past, 0) as n_past",
        f"{clamp_non_negative('y_pred + low')} as y_low",
        f"{clamp_non_negative('y_pred + high')} as y_high",
    )
    table = Table(
        spark, f"{resolve_output_folder(spark, output_dir)}/forecast_intervals"
    )
    return table.replace(intervals).read()
