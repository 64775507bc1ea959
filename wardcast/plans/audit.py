"""Serving audit log analysis: request volume, model lineage and request feature quality.

Jobs read the ``prediction_audit`` table unless ``audit_log`` points to a scoring job's log.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from wardcast.columns import DAY_KEY, MEASURES
from wardcast.functions import bounds
from wardcast.functions.cells import nan_to_null
from wardcast.functions.sql import (
    array,
    derive,
    aliased_columns,
    number,
    struct,
    text,
    string_array,
)
from wardcast.functions.times import utc_day
from wardcast.operators.as_of import join_as_of
from wardcast.operators.distributions import (
    add_cumulative_weights,
    mode_summary,
    resolve_feature_names,
    quantile,
    value_counts,
)
from wardcast.operators.drift import FixedBins
from wardcast.operators.features import (
    CALENDAR_FEATURES,
    FeatureSpec,
    NamedFeatures,
    lag_name,
    mean_name,
)
from wardcast.operators.keyed import lookup
from wardcast.operators.series import lead
from wardcast.plans.serving import request_scoring_audit
from wardcast.session import resolve_output_folder, create_small_dataframe
from wardcast.settings import (
    MONITORING_START,
    SERVING_MODEL,
    DriftRules,
    PredictionRules,
)
from wardcast.sources.inputs import SCHEMAS, read_table, read_training_rows
from wardcast.sources.registry import ENTRY_ORDER
from wardcast.sources.store import Table

MIN_REQUEST_VALUES = 30

# Clients round to two decimals, so differences within this tolerance are not mismatches.
PARITY_TOLERANCE = 0.00501


def _read_audit_calls(
    spark: SparkSession, data_dir: str, audit_log: str | None
) -> DataFrame:
    if audit_log:
        return Table(spark, audit_log).read().select(*SCHEMAS["prediction_audit"])
    return read_table(spark, data_dir, "prediction_audit")


def audit_daily_summary(
    spark: SparkSession, data_dir: str, audit_log: str | None = None
) -> DataFrame:
    """Summarize calls, bounds flags, predictions and exact latency percentiles by day and model."""
    group_keys = ["log_date", "model_uri"]
    valid_predictions = "filter(predictions, p -> not isnan(p) and p is not null)"
    calls = _read_audit_calls(spark, data_dir, audit_log).select(
        "audit_id",
        "model_uri",
        "logged_at",
        *aliased_columns(
            log_date=utc_day("logged_at"),
            negative=f"array_contains(flags, {text(bounds.NEGATIVE_FLAG)})",
            excessive=f"array_contains(flags, {text(bounds.EXCESSIVE_FLAG)})",
            n_predicted=f"size({valid_predictions})",
            predicted=f"aggregate({valid_predictions}, 0d, (so_far, p) -> so_far + p)",
            value="latency_ms",
            n="int(latency_ms is not null)",
        ),
    )
    agg_exprs = aliased_columns(
        n_calls="count(1)",
        n_negative="count_if(negative)",
        n_excessive="count_if(excessive)",
        n_predictions="sum(n_predicted)",
        mean_prediction="try_divide(sum(predicted), sum(n_predicted))",
        latency_p50=quantile(0.5),
        latency_p95=quantile(0.95),
        latency_max="max(value)",
        last_logged_at="max(logged_at)",
    )
    return (
        add_cumulative_weights(calls, group_keys, order=["value", "audit_id"])
        .groupBy(*group_keys)
        .agg(*agg_exprs)
    )


def served_output_monitor(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_name: str = SERVING_MODEL,
    dead_fraction: float = PredictionRules.dead_fraction,
) -> DataFrame:
    """Score the queued requests, then check each day's predictions in the resulting audit log.

    A day is degraded if any raw prediction was negative, or if at least ``dead_fraction`` of its
    predictions are identical. The stored report also includes the details of both checks.
    """
    output_path = resolve_output_folder(spark, output_dir)
    request_scoring_audit(spark, data_dir, output_path, model_name)
    log_table = Table(spark, f"{output_path}/audit_log")
    fallback_schema = (
        "received_at timestamp, flags array<string>, predictions array<double>"
    )
    predictions = (
        log_table.read()
        if log_table.exists()
        else create_small_dataframe(spark, [], fallback_schema)
    ).selectExpr(
        f"{utc_day('received_at')} as request_date",
        "flags",
        "posexplode(predictions) as (at, value)",
    )
    call_filters = {
        "n_calls": "true",
        "n_negative": f"array_contains(flags, {text(bounds.NEGATIVE_FLAG)})",
        "n_excessive": f"array_contains(flags, {text(bounds.EXCESSIVE_FLAG)})",
    }
    counts = predictions.groupBy("request_date", "value").agg(
        *aliased_columns(
            {
                name: f"count_if(at = 0 and {condition})"
                for name, condition in call_filters.items()
            },
            n="count(1)",
        )
    )
    daily_stats = counts.groupBy("request_date").agg(
        *aliased_columns({name: f"sum({name})" for name in call_filters}),
        *aliased_columns(
            mean_prediction="sum(n * value) / sum(n)", max_prediction="max(value)"
        ),
        *aliased_columns(mode=struct(mode_summary())),
    )
    is_varied = f"mode.identical_fraction < {number(dead_fraction)}"
    is_in_range = "n_negative = 0"
    daily_status = derive(
        daily_stats,
        identical_fraction="mode.identical_fraction",
        overall_status=f"if({is_varied} and {is_in_range}, 'healthy', 'degraded')",
        checks=struct(
            dead_predictions=struct(
                passed=is_varied, limit=number(dead_fraction), details="mode"
            ),
            negative_predictions=struct(passed=is_in_range, n_calls="n_negative"),
        ),
    )
    report = Table(spark, f"{output_path}/served_output_report").replace(
        daily_status.drop("mode")
    )
    return report.read().drop("checks")


def audit_model_attribution(
    spark: SparkSession, data_dir: str, audit_log: str | None = None
) -> DataFrame:
    """Attribute each logged call to the training run whose model served it.

    This needs an as-of join: the log only records a registry stage, whose run changes over time.
    """
    calls = _read_audit_calls(spark, data_dir, audit_log).select(
        "audit_id", "logged_at", "model_uri"
    )
    entries = read_table(spark, data_dir, "registry_log").selectExpr(
        "concat('models:/', model_name, '/', stage) as model_uri",
        *ENTRY_ORDER,
        "run_id",
    )
    runs = read_table(spark, data_dir, "training_runs").select(
        "run_id", "validation_status"
    )
    stage_history = lookup(entries, runs, ["run_id"], "left")
    attributed = join_as_of(
        calls, stage_history, ["model_uri"], ["logged_at", "audit_id"], ENTRY_ORDER
    )
    return attributed.selectExpr(
        *calls.columns,
        "then.entry_id",
        "then.run_id",
        "then.validation_status",
        "then.run_id <> now.run_id as superseded",
    )


def _extract_request_values(
    audit_df: DataFrame, names: list[str], keep_cols: list[str]
) -> DataFrame:
    """Extract non-missing request values for ``names``; ``feature_no`` is the index in ``names``."""
    entries = audit_df.selectExpr(*keep_cols, "inline(request_features)")
    return entries.selectExpr(
        *keep_cols,
        f"int(array_position({string_array(names)}, name)) - 1 as feature_no",
        f"{nan_to_null('value')} as value",
    ).where("feature_no >= 0 and value is not null")


def _find_request_feature_names(audit_df: DataFrame, names: list[str]) -> list[str]:
    """Return the ``names`` present in at least one request, so unused features can be skipped."""
    request_names = audit_df.selectExpr(
        "explode(request_features.name) as name"
    ).distinct()
    found = {
        row.name
        for row in request_names.where(
            f"array_contains({string_array(names)}, name)"
        ).collect()
    }
    return [name for name in names if name in found]


def request_feature_drift(
    spark: SparkSession,
    data_dir: str,
    start: date = MONITORING_START,
    min_values: int = MIN_REQUEST_VALUES,
    rules: DriftRules = DriftRules(),
    audit_log: str | None = None,
) -> DataFrame:
    """Score request feature drift per model against each source measure's training distribution."""
    audit_df = _read_audit_calls(spark, data_dir, audit_log)
    feature_to_measure = {name: name for name in MEASURES}
    feature_to_measure |= {
        lag_name(name, offset): name for name in MEASURES for offset in FeatureSpec.lags
    }
    feature_to_measure = {
        name: feature_to_measure[name]
        for name in _find_request_feature_names(audit_df, list(feature_to_measure))
    }
    training_counts = value_counts(
        read_training_rows(spark, data_dir, start),
        sorted(set(feature_to_measure.values())),
    )
    bins = FixedBins.fit(training_counts).under_names(feature_to_measure)
    group_keys = ["model_uri"]
    bin_counts = bins.count_values(
        _extract_request_values(audit_df, bins.features, group_keys), group_keys
    )
    scores = bins.score(bin_counts, group_keys, rules).drop("current_counts")
    return scores.where(f"n_current >= {min_values}")


def serving_skew_check(
    spark: SparkSession,
    data_dir: str,
    tolerance: float = PARITY_TOLERANCE,
    audit_log: str | None = None,
) -> DataFrame:
    """Detect training-serving skew by comparing request and training features by state and date."""
    audit_df = _read_audit_calls(spark, data_dir, audit_log).dropna(
        subset=list(DAY_KEY)
    )
    training_features = [
        *MEASURES,
        *(lag_name(name, offset) for name in MEASURES for offset in FeatureSpec.lags),
        *(
            mean_name(name, window_size)
            for name in MEASURES
            for window_size in FeatureSpec.windows
        ),
        *CALENDAR_FEATURES,
    ]
    names = _find_request_feature_names(audit_df, training_features)
    history = NamedFeatures.among(names).compute(
        read_table(spark, data_dir, "capacity_daily")
    )
    deduplicated = history.nearby({"next_date": lead("date")}).rows.where(
        "not (next_date <=> date)"
    )
    expected = deduplicated.selectExpr(
        *DAY_KEY, f"cast({array(names)} as array<double>) as expected"
    )
    matched = lookup(audit_df.select(*DAY_KEY, "request_features"), expected, DAY_KEY)
    diffs = derive(
        _extract_request_values(matched, names, ["state", "expected"]),
        gap="abs(value - get(expected, feature_no))",
    )
    mismatch_count = f"count_if(gap > {number(tolerance)})"
    agg_exprs = {
        "n_compared": "count(1)",
        "n_mismatched": mismatch_count,
        "mismatch_rate": f"{mismatch_count} / count(1)",
        "max_abs_diff": "max(gap)",
    }
    summary = diffs.groupBy("state", "feature_no").agg(*aliased_columns(agg_exprs))
    return resolve_feature_names(summary, names).select("state", "feature", *agg_exprs)
