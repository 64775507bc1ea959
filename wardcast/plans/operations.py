"""Scheduled daily pipeline that orchestrates the ingest, serving and monitoring jobs."""

from datetime import UTC, date

from pyspark.sql import DataFrame, SparkSession

from wardcast.columns import DAY_KEY, FEED_ORDER
from wardcast.functions.sql import day, derive, instant, map_lookup
from wardcast.functions.times import utc_day
from wardcast.models.serving import ServingModel
from wardcast.operators.feed import snapshot_to_versions, parse_feed_rows
from wardcast.plans import ingest
from wardcast.plans.drift import stored_baseline
from wardcast.plans.monitoring import write_pull_report, monitor_pulls
from wardcast.plans.serving import (
    republish_forecasts,
    load_serving_model,
    write_point_in_time_forecasts,
)
from wardcast.session import (
    resolve_output_folder,
    create_small_dataframe,
    repartition_small_scan,
    run_concurrently,
)
from wardcast.settings import MONITORING_START, SERVING_MODEL, PullRules
from wardcast.sources.inputs import read_table
from wardcast.sources.ledger import (
    LOADED,
    REJECTED,
    PullValidationResult,
    build_pull_filter,
    filter_by_pull_ids,
    validate_pending_pulls,
)
from wardcast.sources.store import Table

LEDGER_SCHEMA = (
    "pull_id bigint, pulled_at timestamp, n_rows bigint, last_row_id bigint, outcome string, "
    "failed_checks string, overall_health string, overall_drift string, max_psi double, "
    "n_drifted bigint, model_version string, n_forecasts bigint"
)


def _get_run_date(pull: dict) -> date:
    return pull["pulled_at"].astimezone(UTC).date()


def _sort_pulls_by_time(pulls: dict[int, dict]) -> list[dict]:
    return sorted(pulls.values(), key=lambda pull: (pull["pulled_at"], pull["pull_id"]))


def _get_backfill_start_date(validation: PullValidationResult, feed: DataFrame) -> date:
    """Return the earliest date to backfill, or ``date.max`` if there is none.

    A new or changed outcome applies from the pull's run date, and a late-arriving row from the
    date it was received.
    """
    affected_dates, late_row_filters = [], []
    for pull_id, pull in validation.judged.items():
        previous_entry = validation.before.get(pull_id)
        if previous_entry is None or previous_entry["outcome"] != pull["outcome"]:
            affected_dates.append(_get_run_date(pull))
        elif pull["outcome"] == LOADED:
            late_row_filters.append(
                f"pull_id = {pull_id} and row_id > {previous_entry['last_row_id']}"
            )
    if late_row_filters:
        affected_dates += (
            feed.where(" or ".join(late_row_filters))
            .selectExpr(f"min({utc_day('received_at')})")
            .first()
        )
    return min(filter(None, affected_dates), default=date.max)


def _backfill_forecasts(
    model: ServingModel,
    validation: PullValidationResult,
    start_date: date,
    current_df: DataFrame,
    versions: DataFrame,
    output_root: str,
) -> dict[int, dict]:
    """Backfill forecasts for run dates from ``start_date`` on and return ledger fields per pull."""
    pulls = [
        pull
        for pull in (validation.before | validation.judged).values()
        if _get_run_date(pull) >= start_date
    ]
    loaded_pulls = [pull for pull in pulls if pull["outcome"] == LOADED]
    run_dates = set(map(_get_run_date, loaded_pulls))
    table = Table(
        current_df.sparkSession, f"{output_root}/morning_forecasts", "run_date"
    )
    if not (run_dates or pulls and table.exists()):
        return {}

    run_date_by_pull = {
        pull_id: day(_get_run_date(pull))
        for pull_id, pull in validation.all_loaded.items()
    }
    known_on = (
        f"greatest({utc_day('received_at')}, {map_lookup('pull_id', run_date_by_pull)})"
    )
    # In a normal daily run all current rows are available by the run date, so skip older versions.
    is_catching_up = not current_df.where(f"{known_on} > {day(start_date)}").isEmpty()
    history = derive(versions if is_catching_up else current_df, known_on=known_on)
    write_point_in_time_forecasts(
        table, model, history, run_dates, dropped=map(_get_run_date, pulls)
    )

    pull_time_by_date = {
        day(_get_run_date(pull)): instant(pull["pulled_at"])
        for pull in _sort_pulls_by_time(validation.all_loaded)
    }
    written_at = f"timestamp({map_lookup('run_date', pull_time_by_date)})"
    forecasts = derive(table.read(), y_pred="raw_pred", written_at=written_at)
    republish_forecasts(forecasts, [pull["pulled_at"] for pull in pulls], output_root)
    forecast_counts = dict(
        table.read(list(map(str, run_dates))).groupBy("run_date").count().collect()
    )
    default_fields = {
        pull["pull_id"]: {"model_version": None, "n_forecasts": None} for pull in pulls
    }
    return default_fields | {
        pull["pull_id"]: {
            "model_version": str(model.run_id),
            "n_forecasts": forecast_counts.get(_get_run_date(pull), 0),
        }
        for pull in loaded_pulls
    }


def _extract_report_metrics(report: dict) -> dict:
    drift = report["drift_report"]
    psi_scores = [
        entry["psi"] for entry in drift["per_feature_drift"] if "psi" in entry
    ]
    return {
        "overall_health": report["health_report"]["overall_health"],
        "overall_drift": drift["overall_drift"],
        "max_psi": max(psi_scores, default=None),
        "n_drifted": drift["feature_drift_summary"]["significant"],
    }


def daily_operations_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_name: str = SERVING_MODEL,
    start: date = MONITORING_START,
    rules: PullRules = PullRules(),
) -> DataFrame:
    """Run the daily pipeline: land and validate new pulls, merge, forecast, publish and monitor.

    Returns the ledger, with one row per pull. Missed days are backfilled in one run: each pull gets
    a report, and each run date with a loaded pull gets point-in-time forecasts. A pull with
    late-arriving rows is revalidated and merged again, or retracted if it now fails. The ledger is
    written last and all earlier steps are idempotent, so an interrupted run is safe to retry.
    """
    output_root = resolve_output_folder(spark, output_dir)
    feed = read_table(spark, data_dir, "capacity_feed")
    daily, pulls = (
        read_table(spark, data_dir, name) for name in ("capacity_daily", "pulls")
    )
    ledger = Table(spark, f"{output_root}/operations_ledger")
    validation, current_table, baseline, model = run_concurrently(
        spark,
        lambda: validate_pending_pulls(
            pulls, feed, ledger, f"{output_root}/rejected_pulls", rules
        ),
        lambda: ingest.current_table(spark, output_root, daily),
        lambda: stored_baseline(spark, data_dir, output_root, start),
        lambda: load_serving_model(spark, data_dir, output_root, model_name),
    )
    if validation is None:
        return ledger.added_to(create_small_dataframe(spark, [], LEDGER_SCHEMA))
    incoming_rows = filter_by_pull_ids(feed, validation.judged)

    def land_pulls() -> None:
        landing_table = Table(
            spark, f"{output_root}/landed_pulls", "pull_id", clustered=True
        )
        landing_table.replace_partitions(
            incoming_rows, list(map(str, validation.judged))
        )

    def merge_and_forecast() -> dict[int, dict]:
        accepted_rows = parse_feed_rows(filter_by_pull_ids(feed, validation.all_loaded))
        versions = snapshot_to_versions(daily).unionByName(accepted_rows)
        current_table.retract(
            build_pull_filter(validation.judged_as(REJECTED)),
            DAY_KEY,
            FEED_ORDER,
            versions,
        )
        if loaded_pulls := validation.judged_as(LOADED):
            ingest.merge_newest(
                current_table,
                ingest.reduce_feed(filter_by_pull_ids(feed, loaded_pulls), output_root),
            )
        backfill_start = _get_backfill_start_date(validation, feed)
        return (
            _backfill_forecasts(
                model,
                validation,
                backfill_start,
                current_table.read(),
                versions,
                output_root,
            )
            if model
            else {}
        )

    def run_monitoring() -> dict[int, dict]:
        reports, _ = monitor_pulls(
            repartition_small_scan(incoming_rows, "row_id"),
            validation.verdicts,
            baseline,
        )
        for pull in _sort_pulls_by_time(validation.judged):
            write_pull_report(
                spark,
                f"{output_root}/reports/{model_name}",
                pull,
                reports[pull["pull_id"]],
            )
        return {
            pull_id: _extract_report_metrics(report)
            for pull_id, report in reports.items()
        }

    *ledger_updates, _ = run_concurrently(
        spark, merge_and_forecast, run_monitoring, land_pulls
    )
    ledger_entries = {}
    for source in (validation.before, validation.judged, *ledger_updates):
        for pull_id, fields in source.items():
            ledger_entries.setdefault(pull_id, {}).update(fields)
    return ledger.replace(
        create_small_dataframe(spark, ledger_entries.values(), LEDGER_SCHEMA).coalesce(
            1
        )
    ).read()
