"""Forecast monitoring: drift, constant predictions, bounds checks and capacity overflow."""

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from wardcast.columns import ICU_BEDS, OCCUPANCY
from wardcast.functions import bounds, stability
from wardcast.functions.sql import (
    array,
    day,
    derive,
    instant,
    aliased_columns,
    number,
    struct,
    text,
)
from wardcast.functions.times import minutes_between, month_start
from wardcast.operators import drift
from wardcast.operators.as_of import join_as_of
from wardcast.operators.distributions import mode_summary
from wardcast.operators.feed import get_daily_measure
from wardcast.operators.keyed import latest
from wardcast.operators.sketches import estimate_modes
from wardcast.session import materialize, resolve_output_folder
from wardcast.settings import MONITORING_START, DriftRules, PredictionRules
from wardcast.sources.inputs import read_table
from wardcast.sources.store import Table

FORECASTS_START = date(2024, 3, 15)
MONITORED_AT = datetime(2024, 7, 15, 7, tzinfo=UTC)


def prediction_monitor_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    start: date = MONITORING_START,
    as_of: datetime = MONITORED_AT,
    rules: PredictionRules = PredictionRules(),
) -> DataFrame:
    """Classify each model version as healthy or degraded from its predictions since ``start``.

    Checks for drift against earlier predictions, a single dominant value, stale output and
    negative values. The saved report includes the metrics for each check.
    """
    is_current = f"forecast_date >= {day(start)}"
    count_exprs = aliased_columns(
        n_baseline=f"count(value) filter (where not {is_current})",
        n_current=f"count(value) filter (where {is_current})",
        written_at="max(written_at)",
    )
    forecasts = read_table(spark, data_dir, "forecasts").withColumnRenamed(
        "y_pred", "value"
    )
    counts = materialize(forecasts.groupBy("model_version", "value").agg(*count_exprs))
    metric_exprs = aliased_columns(
        mode_summary("n_current"),
        n_negative="sum(if(value < 0, n_current, 0))",
        min_prediction="min(if(n_current > 0, value, null))",
        stale_minutes=minutes_between("max(written_at)", instant(as_of)),
    )
    psi_df = drift.Comparison(counts, ["model_version"]).indexed().drop("ks_statistic")
    metrics_df = psi_df.join(
        counts.groupBy("model_version").agg(*metric_exprs), "model_version"
    )
    check_specs = {
        "prediction_drift": ("psi", "<", rules.psi_threshold),
        "dead_predictions": ("identical_fraction", "<", rules.dead_fraction),
        "prediction_freshness": ("stale_minutes", "<=", rules.max_stale_minutes),
        "negative_predictions": ("n_negative", "<=", 0),
    }
    checks = array(
        struct(
            name=text(name),
            observed=f"double({metric})",
            threshold=number(threshold),
            passed=f"{metric} {operator} {number(threshold)}",
        )
        for name, (metric, operator, threshold) in check_specs.items()
    )
    drift_rules = DriftRules(
        psi_significant=rules.psi_threshold, psi_moderate=rules.psi_threshold / 2
    )
    report = derive(
        derive(metrics_df, checks=checks),
        as_of=instant(as_of),
        drift_level=stability.drift_level(drift_rules),
        failed_checks="array_join(filter(checks, c -> not c.passed).name, ',')",
        overall_status="if(forall(checks, c -> c.passed), 'healthy', 'degraded')",
    )
    reports_table = Table(
        spark, f"{resolve_output_folder(spark, output_dir)}/prediction_reports"
    )
    stored_reports = reports_table.overwrite_keys(
        report, ["model_version", "as_of"]
    ).read()
    return stored_reports.where(f"as_of = {instant(as_of)}").select(
        "model_version",
        "n_current",
        "psi",
        "drift_level",
        "identical_fraction",
        "n_negative",
        "stale_minutes",
        "failed_checks",
        "overall_status",
    )


def dead_prediction_scan(
    spark: SparkSession,
    data_dir: str,
    start: date = MONITORING_START,
    dead_fraction: float = PredictionRules.dead_fraction,
) -> DataFrame:
    """Check each model version and state for predictions stuck on one value since ``start``."""
    group_keys = ["model_version", "state"]
    recent_df = read_table(spark, data_dir, "forecasts").where(
        f"forecast_date >= {day(start)}"
    )
    counts = recent_df.groupBy(*group_keys, *aliased_columns(value="y_pred")).agg(
        *aliased_columns(n="count(1)")
    )
    modes = counts.groupBy(*group_keys).agg(*aliased_columns(mode_summary()))
    return derive(modes, passed=f"identical_fraction < {number(dead_fraction)}")


def approx_dead_predictions(
    spark: SparkSession,
    data_dir: str,
    dead_fraction: float = PredictionRules.dead_fraction,
) -> DataFrame:
    """Detect stuck predictions per model version and month across the full forecast log.

    Uses approximate modes to avoid shuffling the prediction values.
    """
    forecasts = derive(
        read_table(spark, data_dir, "forecasts"), month=month_start("forecast_date")
    )
    is_dead = f"mode_share >= {number(dead_fraction)}"
    return estimate_modes(forecasts, "y_pred", ["model_version", "month"]).selectExpr(
        "model_version",
        "month",
        "n_values as total_predictions",
        "n_distinct as unique_estimate",
        "mode_share as identical_estimate",
        f"{is_dead} as dead",
        f"if({is_dead}, mode, null) as stuck_value",
    )


def prediction_bounds_clamp(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    training_end: date = FORECASTS_START,
) -> DataFrame:
    """Write all forecasts flagged and clamped at zero, and return a bounds summary per batch."""
    training_df = read_table(spark, data_dir, "capacity_daily").where(
        f"date < {day(training_end)}"
    )
    training_max = training_df.selectExpr(f"max({OCCUPANCY})").first()[0]
    forecasts = read_table(spark, data_dir, "forecasts")
    Table(
        spark, f"{resolve_output_folder(spark, output_dir)}/clamped_forecasts"
    ).replace(
        derive(
            forecasts,
            y_pred=bounds.clamp_non_negative("y_pred"),
            flag=bounds.flag("y_pred", training_max),
        )
    )
    batch_stats = forecasts.groupBy("model_version", "forecast_date").agg(
        *aliased_columns(
            training_max=number(training_max),
            n_predictions="count(y_pred)",
            n_negative="count_if(y_pred < 0)",
            n_excessive=f"count_if({bounds.is_excessive('y_pred', training_max)})",
            min_raw="min(y_pred)",
            max_raw="max(y_pred)",
            mean_clamped=f"avg({bounds.clamp_non_negative('y_pred')})",
        )
    )
    violation_flags = bounds.flags("n_negative > 0", "n_excessive > 0")
    return derive(batch_stats, flags=f"array_join({violation_flags}, ',')")


def overflow_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weeks forecast to exceed the staffed ICU beds reported as of the forecast date."""
    week_keys = ["state", "forecast_date", "model_version"]
    valid_df = (
        read_table(spark, data_dir, "forecasts")
        .where("y_pred is not null")
        .drop("horizon")
    )
    latest_df = latest(valid_df, [*week_keys, "target_date"], ["written_at", "y_pred"])
    # The collected list is bounded: at most one forecast for each of the week's seven days.
    weekly_df = latest_df.groupBy(*week_keys).agg(
        *aliased_columns(days="collect_list(struct(target_date, y_pred))")
    )
    staffed_beds = read_table(spark, data_dir, "capacity_daily").where(
        f"{ICU_BEDS} is not null"
    )
    capacity = get_daily_measure(staffed_beds, ICU_BEDS, "beds")
    joined_df = join_as_of(
        materialize(weekly_df),
        capacity,
        ["state"],
        ["forecast_date", "model_version"],
        ["date"],
    )
    overflow_df = derive(joined_df, over="filter(days, d -> d.y_pred > then.beds)")
    return overflow_df.where("size(over) > 0").select(
        "model_version",
        "state",
        "forecast_date",
        *aliased_columns(
            beds="then.beds",
            beds_date="then.date",
            n_days_over="size(over)",
            first_over_date="array_min(over.target_date)",
            peak_forecast="array_max(over.y_pred)",
            shortfall="array_max(over.y_pred) - then.beds",
        ),
    )
