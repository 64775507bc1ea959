"""Streaming jobs for request scoring and prediction monitoring."""

from pyspark.sql import DataFrame, SparkSession

from wardcast.columns import FEED_ORDER, OCCUPANCY
from wardcast.functions.metrics import ERROR_SUM_COLUMNS, error_sums, pooled_metrics
from wardcast.functions.sql import derive, aliased_columns, number
from wardcast.functions.times import minutes_between, time_slot, utc_day, utc_hour
from wardcast.models.serving import milliseconds_each, rejections
from wardcast.operators.evaluation import explode_predictions
from wardcast.operators.feed import parse_feed_rows
from wardcast.operators.keyed import broadcast_if_small, latest, lookup
from wardcast.plans.serving import arrival_partition_expr, load_serving_model
from wardcast.session import (
    cached,
    resolve_output_folder,
    create_small_dataframe,
    repartition_small_scan,
    run_concurrently,
)
from wardcast.settings import SERVING_MODEL, PredictionRules
from wardcast.sources.store import Table, by_period
from wardcast.streaming.runner import Pace, run_stream_to_table

PREDICTION_SCHEMA = (
    "request_id bigint, horizon int, received_at timestamp, y_pred double, flag string"
)

_CASE_KEY = ("state", "target_date")
_SUMS_KEY = ("model_version", "target_date", "magnitude")


def stream_request_scoring(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_name: str = SERVING_MODEL,
    pace: Pace = Pace(),
) -> DataFrame:
    """Score each request exactly once, even with duplicate or late delivery.

    Each batch is deduplicated against a table of processed request ids. That table is written
    last, so a replayed batch sees the same requests as new, and each output commits a batch once.
    """
    output_root = resolve_output_folder(spark, output_dir)
    model = load_serving_model(spark, data_dir, output_root, model_name)
    if model is None:
        return create_small_dataframe(spark, [], PREDICTION_SCHEMA)
    table = Table(
        spark, f"{output_root}/live_predictions", arrival_partition_expr(spark)
    )
    audit_log = Table(
        spark, f"{output_root}/live_audit_log", arrival_partition_expr(spark), "json"
    )
    dead_letters = Table(
        spark, f"{output_root}/live_dead_letters", arrival_partition_expr(spark)
    )
    processed_requests = Table(
        spark, f"{output_root}/live_handled_requests", arrival_partition_expr(spark)
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        new_requests = processed_requests.without_known(
            repartition_small_scan(batch, "request_id"), ["request_id"]
        )
        with cached(model.score_requests(new_requests)) as scored:
            audit_records = model.audit_records(scored, milliseconds_each(scored))
            passthrough_columns = ["request_id", "received_at", "horizon_flags"]
            exploded = explode_predictions(
                scored.where("status = 'ok'"), model.horizons, passthrough_columns
            )
            predictions = exploded.selectExpr(
                "request_id",
                "horizon",
                "received_at",
                "y_pred",
                "horizon_flags[index] as flag",
            )
            run_concurrently(
                spark,
                lambda: table.append(predictions, batch_id),
                lambda: audit_log.append(audit_records, batch_id),
                lambda: dead_letters.append(rejections(scored), batch_id),
            )
            processed_requests.append(
                scored.select("request_id", "received_at"), batch_id
            )

    return run_stream_to_table(
        table, pace.read(spark, data_dir, "predict_requests"), process_batch, pace
    )


def stream_prediction_health(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    dead_fraction: float = PredictionRules.dead_fraction,
    pace: Pace = Pace(),
) -> DataFrame:
    """Track negative, missing and constant forecasts per model version and hour written.

    The mode cannot be merged from batch summaries, so each batch's value counts are appended to
    a table partitioned by day, and the affected hours are re-aggregated from that table.
    """
    output_root = resolve_output_folder(spark, output_dir)
    group_keys = ["model_version", "window_start"]
    counts = Table(
        spark, f"{output_root}/live_prediction_counts", utc_day("window_start")
    )
    table = Table(
        spark,
        f"{output_root}/live_prediction_health",
        by_period(spark, utc_day("window_start")),
    )
    predictions = pace.read(spark, data_dir, "forecasts").selectExpr(
        "model_version",
        f"{utc_hour('written_at')} as window_start",
        "y_pred",
        "1L as n",
        "written_at",
    )
    n_non_null = "if(y_pred is null, 0, n)"
    agg_exprs = aliased_columns(
        n_predictions=f"sum({n_non_null})",
        n_missing=f"sum(n - {n_non_null})",
        n_negative="sum(if(y_pred < 0, n, 0))",
        min_prediction="min(y_pred)",
        identical_fraction=f"coalesce(try_divide(max({n_non_null}), sum({n_non_null})), 1)",
        last_written_at="max(written_at)",
    )

    def count_values(df: DataFrame) -> DataFrame:
        return df.groupBy(*group_keys, "y_pred").agg(
            *aliased_columns(n="sum(n)", written_at="max(written_at)")
        )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        counts.append(count_values(batch), batch_id)
        is_healthy = f"n_negative = 0 and identical_fraction < {number(dead_fraction)}"
        with cached(batch.select(*group_keys).distinct()) as affected_keys:
            stored_counts = counts.read(counts.partitions_of(affected_keys))
            hourly_counts = count_values(
                lookup(
                    stored_counts,
                    broadcast_if_small(affected_keys),
                    group_keys,
                    "left_semi",
                )
            )
            with cached(
                derive(
                    hourly_counts.groupBy(*group_keys).agg(*agg_exprs),
                    healthy=is_healthy,
                )
            ) as hourly_health:
                table.overwrite_keys(hourly_health, group_keys)

    return run_stream_to_table(table, predictions, process_batch, pace)


def _merge_activity_sessions(sessions: DataFrame, max_gap_minutes: float) -> DataFrame:
    """Merge each model's activity sessions that are at most ``max_gap_minutes`` apart.

    A time slot of that length cannot contain a longer gap, so sessions are pre-aggregated by slot.
    The window's row count is then bounded by the time range, regardless of request volume.
    """
    bounds = aliased_columns(
        active_from="min(active_from)", silent_from="max(silent_from)"
    )
    slots = sessions.groupBy(
        "model_uri", *aliased_columns(slot=time_slot("active_from", max_gap_minutes))
    ).agg(*bounds)
    window_spec = "partition by model_uri order by active_from"
    previous_end = f"max(silent_from) over ({window_spec} rows between unbounded preceding and 1 preceding)"
    is_new_session = f"if({minutes_between('heard', 'active_from')} > {number(max_gap_minutes)}, 1, 0)"
    sessionized = derive(
        derive(slots, heard=previous_end),
        spell_no=f"sum({is_new_session}) over ({window_spec})",
    )
    merged = sessionized.groupBy("model_uri", "spell_no").agg(*bounds).drop("spell_no")
    return derive(merged, resumed_at=f"lead(active_from) over ({window_spec})")


def stream_prediction_silences(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_stale_minutes: float = PredictionRules.max_stale_minutes,
    pace: Pace = Pace(),
) -> DataFrame:
    """Track gaps in each served model's audit log; late records can split or close a gap.

    The stored table has one row per activity session and the gap that follows it. A model's
    last gap is open-ended, and is measured up to the latest record across all models.
    """
    table = Table(spark, f"{resolve_output_folder(spark, output_dir)}/live_silences")
    audit_events = pace.read(spark, data_dir, "prediction_audit").selectExpr(
        "model_uri", "logged_at as active_from", "logged_at as silent_from"
    )

    def merge_sessions(stored: DataFrame, incoming: DataFrame) -> DataFrame:
        return _merge_activity_sessions(
            stored.select(*incoming.columns).union(incoming), max_stale_minutes
        )

    sessions = run_stream_to_table(
        table, audit_events, lambda batch, _: table.merge(batch, merge_sessions), pace
    )
    latest_micros = sessions.selectExpr(
        "coalesce(unix_micros(max(silent_from)), 0)"
    ).first()[0]
    gap_minutes = minutes_between(
        "silent_from", f"coalesce(resumed_at, timestamp_micros({latest_micros}))"
    )
    gaps = derive(sessions.drop("active_from"), stale_minutes=gap_minutes)
    return gaps.where(f"stale_minutes > {number(max_stale_minutes)}")


def _compute_error_sum_deltas(
    forecasts: DataFrame, actuals: DataFrame, batch_no: int
) -> DataFrame:
    """Return the given rows' error sums after a batch, and their negated sums from before it.

    Errors are bucketed by ``magnitude``, so retracting a very large error does not reduce the
    floating-point precision of the other sums.
    """
    sign_expr = f"explode(if(batch_no < {batch_no}, array(1, -1), array(1)))"
    join_keys = [*_CASE_KEY, "sign"]
    latest_actuals = latest(
        derive(actuals, sign=sign_expr), join_keys, FEED_ORDER
    ).where("y_true is not null")
    pairs = derive(
        lookup(
            derive(forecasts, sign=sign_expr),
            latest_actuals.select(*join_keys, "y_true"),
            join_keys,
        ),
        magnitude="floor(log2(least(abs(y_pred - y_true), 1e300)) / 8)",
    )
    sums = pairs.groupBy(*_SUMS_KEY, "sign").agg(*aliased_columns(error_sums()))
    return sums.select(
        *_SUMS_KEY,
        *aliased_columns({name: f"sign * {name}" for name in ERROR_SUM_COLUMNS}),
    )


def _merge_error_sums(stored: DataFrame, changes: DataFrame) -> DataFrame:
    agg_exprs = {
        name: (
            f"nanvl(sum({name}), double('inf'))"
            if dtype == "double"
            else f"sum({name})"
        )
        for name, dtype in changes.select(*ERROR_SUM_COLUMNS).dtypes
    }
    merged = (
        stored.unionByName(changes).groupBy(*_SUMS_KEY).agg(*aliased_columns(agg_exprs))
    )
    return merged.where("n_samples > 0")


def stream_backtest_errors(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Maintain errors per model version and target date from streaming forecasts and actuals.

    Either side may arrive first and actuals may be revised, but a stream-stream join cannot
    retract its output. Both sides are appended to logs instead, and the stored error sums are
    corrected for only the states and dates affected by each batch.
    """
    output_root = resolve_output_folder(spark, output_dir)
    partition_expr = by_period(spark, "target_date")
    forecasts, actuals, sums, table = (
        Table(spark, f"{output_root}/live_backtest_{name}", partition_expr)
        for name in ("forecasts", "actuals", "sums", "errors")
    )
    forecast_stream = pace.read(spark, data_dir, "forecasts").select(
        *_CASE_KEY, "model_version", "y_pred"
    )
    actuals_stream = parse_feed_rows(
        pace.read(spark, data_dir, "capacity_feed"), [OCCUPANCY]
    ).selectExpr("state", "date as target_date", *FEED_ORDER, f"{OCCUPANCY} as y_true")

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        batch_no = batch_id or 0
        tagged_batch = derive(batch, batch_no=f"{batch_no}L")
        new_forecasts = tagged_batch.where("row_id is null").select(
            *forecast_stream.columns, "batch_no"
        )
        new_actuals = tagged_batch.where("row_id is not null").select(
            *actuals_stream.columns, "batch_no"
        )
        with cached(batch.select(*_CASE_KEY).distinct()) as affected_keys:
            affected_partitions, lookup_keys, *_ = run_concurrently(
                spark,
                lambda: table.partitions_of(affected_keys),
                lambda: broadcast_if_small(affected_keys),
                lambda: forecasts.append(new_forecasts, batch_id),
                lambda: actuals.append(
                    latest(new_actuals, _CASE_KEY, FEED_ORDER), batch_id
                ),
            )
            logs = (
                forecasts.read(affected_partitions),
                actuals.read(affected_partitions),
            )
            filtered_logs = (
                lookup(log, lookup_keys, _CASE_KEY, "left_semi") for log in logs
            )
            with cached(_compute_error_sum_deltas(*filtered_logs, batch_no)) as changes:
                sums.merge(changes, _merge_error_sums, batch_id)
        grouped_sums = sums.read(affected_partitions).groupBy(
            "model_version", "target_date"
        )
        table.replace_partitions(
            grouped_sums.agg(*aliased_columns(pooled_metrics())), affected_partitions
        )

    combined_stream = forecast_stream.where("y_pred is not null").unionByName(
        actuals_stream, allowMissingColumns=True
    )
    return run_stream_to_table(table, combined_stream, process_batch, pace)
