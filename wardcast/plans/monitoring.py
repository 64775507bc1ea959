"""Batch monitoring: health checks, drift detection, alerts and reports."""

from collections import defaultdict
from datetime import UTC, datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from wardcast.columns import DAY_KEY
from wardcast.functions.metrics import relative_change
from wardcast.functions.sql import array, derive, struct, text, string_array
from wardcast.operators import drift
from wardcast.operators.alerts import build_drift_alerts, build_health_alerts
from wardcast.operators.distributions import value_counts
from wardcast.operators.feed import cast_measures
from wardcast.operators.reports import REPORT_KIND
from wardcast.operators.validation import as_one_pull, check_health
from wardcast.session import (
    resolve_output_folder,
    collect_records,
    create_small_dataframe,
    run_concurrently,
)
from wardcast.settings import SERVING_MODEL, DriftRules, HealthRules
from wardcast.sources.baseline import Baseline
from wardcast.sources.csv_files import read_batch
from wardcast.sources.files import Folder, build_report_filename, utc_now

REPORT_DECIMALS = 4


def _materialize_summary(summary: DataFrame) -> DataFrame:
    """Collect and rebuild a small summary (a few rows per pull) to avoid recomputing it on reuse."""
    return create_small_dataframe(
        summary.sparkSession, collect_records(summary), summary.schema
    ).coalesce(1)


def _collect_by_pull(summary: DataFrame) -> dict[int, list[dict]]:
    records_by_pull = defaultdict(list)
    for record in collect_records(summary):
        records_by_pull[record.pop("pull_id")].append(record)
    return records_by_pull


def _build_health_section(health: dict, rules: HealthRules) -> dict:
    return {
        "overall_health": health["overall_health"],
        "n_rows": health["n_rows"],
        "n_columns": len(health["header"]),
        "checks": {
            "schema": {
                "passed": health["schema_ok"],
                "missing_columns": health["lacking"],
                "malformed_dates": health["n_bad_dates"],
            },
            "completeness": {
                "passed": health["completeness_ok"],
                "overall_null_rate": round(
                    health["overall_null_rate"], REPORT_DECIMALS
                ),
                "alerts": health["too_sparse"],
            },
            "duplicates": {
                "passed": health["duplicates_ok"],
                "duplicate_rows": health["duplicate_rows"],
                "key_columns": rules.key_columns,
            },
            "freshness": {
                "passed": health["freshness_ok"],
                "latest_date": health["latest_date"],
                "days_behind": health["days_behind"],
                "threshold_days": rules.max_days_behind,
            },
        },
    }


def _format_drift_entry(entry: dict) -> dict:
    if entry["drift_level"] is None:
        return {
            "feature": entry["feature"],
            "error": "the batch has no value for this feature",
        }
    return {
        key: round(value, REPORT_DECIMALS) if isinstance(value, float) else value
        for key, value in entry.items()
    }


def _compare_to_baseline(
    df: DataFrame, pulls: DataFrame, baseline: Baseline
) -> DataFrame:
    """Return sample sizes, drift metrics, and baseline and current statistics per pull and feature."""
    group_keys = ["pull_id"]
    features = baseline.features()
    bins = baseline.bins()
    counts = value_counts(cast_measures(df, features), features, group_keys)
    psi_scores = bins.score(bins.count_counted(counts, group_keys), group_keys).select(
        *group_keys, "feature", "psi"
    )
    baseline_stats = baseline.statistics().selectExpr(
        "feature", "n_values as n_baseline", "struct(*) as baseline"
    )
    return (
        pulls.selectExpr(*group_keys, f"explode({string_array(features)}) as feature")
        .join(baseline_stats, "feature")
        .join(
            drift.against_baseline(baseline.counts(), counts, group_keys),
            [*group_keys, "feature"],
            "left",
        )
        .join(psi_scores, [*group_keys, "feature"], "left")
        .fillna(0, ["n_current"])
    )


def _compute_statistic_shifts(comparison: DataFrame) -> DataFrame:
    statistic_pairs = array(
        struct(
            statistic=text(name), baseline_value=f"baseline.{name}", current_value=name
        )
        for name in drift.COMPARED_STATISTICS
    )
    long_df = comparison.selectExpr("pull_id", "feature", f"inline({statistic_pairs})")
    return derive(
        long_df, relative_change=relative_change("baseline_value", "current_value")
    )


def _check_missingness_drift(
    baseline: Baseline, health: DataFrame, rules: DriftRules
) -> DataFrame:
    current_rates = health.selectExpr("pull_id", "inline(listed)").selectExpr(
        "pull_id", "name as feature", "null_rate as current_missingness"
    )
    baseline_rates = baseline.statistics().selectExpr(
        "feature", "coalesce(missingness, 0) as baseline_missingness"
    )
    return drift.judge_missingness(
        current_rates.join(baseline_rates, "feature"), rules, ["pull_id"]
    )


def _format_alert_entries(alerts: DataFrame, source: str) -> DataFrame:
    details = "struct(check_name, subject, observed) as details"
    return alerts.selectExpr(
        "pull_id", f"{text(source)} as source", "severity", "message", details
    )


def _build_drift_section(drift_result: dict) -> dict:
    return {
        "overall_drift": drift_result["overall_drift"],
        "feature_drift_summary": {
            key: drift_result[key] for key in ("total", "significant", "moderate")
        },
        "per_feature_drift": [
            _format_drift_entry(entry) for entry in drift_result["features"]
        ],
    }


def monitor_pulls(
    df: DataFrame,
    pulls: DataFrame,
    baseline: Baseline,
    rules: DriftRules = DriftRules(),
) -> tuple[dict[int, dict], DataFrame]:
    """Run health and drift checks on the raw string or typed rows of any number of pulls.

    Returns the reports keyed by pull ID and the ``drift_verdict`` DataFrame.
    """
    spark, now = df.sparkSession, utc_now()
    health_rules = HealthRules(required_columns=tuple(baseline.features()))
    health_checks = check_health(
        df, pulls.select("pull_id", "pulled_at", "header"), health_rules
    )
    health, comparison = run_concurrently(
        spark,
        lambda: _materialize_summary(health_checks),
        lambda: _materialize_summary(_compare_to_baseline(df, pulls, baseline)),
    )
    drift_results = _materialize_summary(
        drift.drift_verdict(comparison, rules, ["pull_id"])
    )
    alerts_df = _format_alert_entries(build_health_alerts(health), "health").union(
        _format_alert_entries(build_drift_alerts(drift_results, ["pull_id"]), "drift")
    )
    sections = (
        health,
        drift_results,
        alerts_df,
        _check_missingness_drift(baseline, health, rules),
        _compute_statistic_shifts(comparison),
    )
    collected_sections = run_concurrently(
        spark, *(partial(_collect_by_pull, section) for section in sections)
    )

    def build_report(pull_id: int) -> dict:
        (checks,), (drift_result,), alerts, missingness, shifts = (
            section[pull_id] for section in collected_sections
        )
        return {
            "generated_at": now,
            "alert_count": len(alerts),
            "alerts": [{"timestamp": now, **alert} for alert in alerts],
            "drift_report": {
                **_build_drift_section(drift_result),
                "columns": {
                    "missing": checks["lacking"],
                    "extra": checks["unexpected"],
                },
                "missingness": missingness,
                "statistics": shifts,
            },
            "health_report": _build_health_section(checks, health_rules),
        }

    return {
        pull_id: build_report(pull_id) for pull_id in collected_sections[0]
    }, drift_results


def write_pull_report(
    spark: SparkSession, report_dir: str, pull: dict, report: dict
) -> None:
    """Write a report named after the pull's timestamp, unless one already exists for that pull."""
    folder = Folder(spark, report_dir)
    timestamp = pull["pulled_at"].astimezone(UTC)
    while folder.has(filename := build_report_filename(REPORT_KIND, timestamp)):
        if folder.read_json(filename).get("pull_id") == pull["pull_id"]:
            return
        timestamp += timedelta(seconds=1)
    folder.write_json(filename, {"pull_id": pull["pull_id"], **report})


def monitor_csv_batch(
    spark: SparkSession,
    batch_path: str,
    baseline_path: str,
    output_dir: str | None = None,
    as_of: datetime | None = None,
    rules: DriftRules = DriftRules(),
    model_name: str = SERVING_MODEL,
) -> DataFrame:
    """Check a CSV batch against a stored baseline, write a report and return per-feature drift.

    Freshness is evaluated at ``as_of``, which defaults to the current time.
    """
    baseline = Baseline(spark, baseline_path)
    raw_df, header = read_batch(spark, batch_path, [*DAY_KEY, *baseline.features()])
    batch_df, pull = as_one_pull(raw_df, header, as_of or utc_now())
    reports, drift_result = monitor_pulls(batch_df, pull, baseline, rules)
    folder = Folder(
        spark, f"{resolve_output_folder(spark, output_dir)}/reports/{model_name}"
    )
    folder.write_report(REPORT_KIND, *reports.values())
    return drift_result.selectExpr(
        "inline(features)", "overall_drift", "severity"
    ).drop("ks_p_value")
