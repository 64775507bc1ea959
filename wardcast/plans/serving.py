"""Model serving jobs: daily batch forecasts, request scoring and forecast publishing."""

from collections.abc import Collection, Iterable, Sequence
from dataclasses import replace
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from wardcast.columns import HORIZONS
from wardcast.functions import bounds
from wardcast.functions.sql import (
    array,
    derive,
    instant,
    aliased_columns,
    number,
    struct,
    text,
)
from wardcast.functions.times import utc_day
from wardcast.models.serving import ServingModel, milliseconds_each, rejections
from wardcast.operators.mornings import RUN_DATE_PANEL, get_point_in_time_history
from wardcast.session import (
    cached,
    materialize,
    resolve_output_folder,
    create_small_dataframe,
    repartition_small_scan,
    run_concurrently,
)
from wardcast.settings import SERVING_MODEL
from wardcast.sources.files import VersionedDocument, utc_now
from wardcast.sources.inputs import SCHEMAS, read_table
from wardcast.sources.registry import Registry, get_serving_entry
from wardcast.sources.store import Table, by_period

FORECAST_SCHEMA = (
    "state string, forecast_date date, target_date date, horizon int, y_pred double, "
    "model_version string, flag string"
)
EXPLANATION_SCHEMA = (
    "state string, place int, forecast_date date, feature string, feature_value double, "
    "contribution double"
)
SCORED_REQUEST_SCHEMA = (
    "request_id bigint, status string, missing string, "
    + "".join(f"y_pred_{horizon} double, " for horizon in HORIZONS)
    + "any_negative boolean, any_excessive boolean"
)

_PUBLISHED_KEY = ("state", "target_date", "model_version")
_PUBLISHED_ORDER = ("forecast_date", "written_at", "raw_pred")
_BATCH_SUMMARY = {
    "n_predictions": "count(1)",
    "n_clamped": f"count_if(flag = {text(bounds.NEGATIVE_FLAG)})",
    "flags": "sort_array(collect_set(flag))",
}


def arrival_partition_expr(spark: SparkSession) -> str:
    """Return the expression that partitions requests by arrival date.

    Duplicate requests share an arrival time, so deduplication only needs to read one partition.
    """
    return by_period(spark, utc_day("received_at"))


def load_serving_model(
    spark: SparkSession,
    data_dir: str,
    output_path: str,
    model_name: str = SERVING_MODEL,
) -> ServingModel | None:
    """Load the Production model for ``model_name``, or the Staging model if it never had one.

    Includes training runs, promotions and rollbacks from both the inputs and ``output_path``.
    """
    registry_log = Registry(spark, f"{output_path}/registry").added_to(
        read_table(spark, data_dir, "registry_log")
    )
    stored_models = read_table(spark, data_dir, "stored_models")
    entry = (
        get_serving_entry(registry_log, model_name)
        .join(stored_models, "run_id", "left")
        .first()
    )
    if entry is None:
        return None
    runs_table = Table(spark, f"{output_path}/training_runs")
    if entry.terms is not None:
        model = ServingModel.from_row(entry)
    elif (
        runs_table.exists()
        and runs_table.read().where(f"run_id = {entry.run_id}").first()
    ):
        model = ServingModel.load(spark, entry.artifact_path)
    else:
        return None
    return replace(model, model_name=model_name, stage=entry.stage)


def write_forecast_batch(
    model: ServingModel, daily_df: DataFrame, output_path: str
) -> tuple[DataFrame, dict]:
    """Forecast from ``daily_df``, then write and return the batch and its summary.

    The batch is partitioned by its latest forecast date and overwrites that partition.
    """
    spark = daily_df.sparkSession
    forecasts = materialize(model.forecast(daily_df))
    summary_exprs = aliased_columns(_BATCH_SUMMARY, batch_date="max(forecast_date)")
    summary = forecasts.agg(*summary_exprs).first().asDict()
    batch_date = str(summary["batch_date"])
    Table(
        spark, f"{output_path}/forecast_batches", "batch_date", clustered=True
    ).replace_partitions(
        derive(forecasts, batch_date=f"try_cast({text(batch_date)} as date)"),
        [batch_date],
    )
    VersionedDocument(spark, f"{output_path}/forecast_runs").write(
        {
            **summary,
            "run_id": model.run_id,
            "stage": model.stage,
            "finished_at": utc_now(),
        }
    )
    return forecasts, summary


def daily_forecast_batch(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_name: str = SERVING_MODEL,
) -> DataFrame:
    """Forecast each state's next seven days, or return no rows if there is no serving model."""
    output_path = resolve_output_folder(spark, output_dir)
    model = load_serving_model(spark, data_dir, output_path, model_name)
    if model is None:
        return create_small_dataframe(spark, [], FORECAST_SCHEMA)
    daily_df = read_table(spark, data_dir, "capacity_daily")
    forecasts, _ = write_forecast_batch(model, daily_df, output_path)
    return forecasts.drop("raw_pred")


def write_point_in_time_forecasts(
    table: Table,
    model: ServingModel,
    versions: DataFrame,
    run_dates: Collection[date],
    dropped: Iterable[date] = (),
) -> Table:
    """Write forecasts for each run date, using only the ``versions`` available at that time.

    Overwrites the partitions for ``run_dates`` and clears those for the ``dropped`` dates.
    """
    if run_dates:
        history = get_point_in_time_history(versions, run_dates, model.rows_needed)
        forecasts = model.forecast(history, RUN_DATE_PANEL)
    else:
        forecasts = table.read([])
    return table.replace_partitions(
        forecasts, [str(run_date) for run_date in (*run_dates, *dropped)]
    )


def write_table_scores(
    model: ServingModel, features_df: DataFrame, keep: Sequence[str], output_path: str
) -> DataFrame:
    """Score a feature table, write the predictions and a summary, and return the predictions."""
    spark = features_df.sparkSession
    scores = model.score_table(features_df, keep).drop("raw_pred")
    stored_scores = Table(spark, f"{output_path}/table_scores").replace(scores).read()
    summary = stored_scores.agg(*aliased_columns(_BATCH_SUMMARY)).first().asDict()
    VersionedDocument(spark, f"{output_path}/scoring_runs").write(
        {**summary, "run_id": model.run_id, "finished_at": utc_now()}
    )
    return stored_scores


def score_feature_table(
    spark: SparkSession,
    table_path: str,
    keep: Sequence[str] = (),
    model_path: str | None = None,
    data_dir: str | None = None,
    output_dir: str | None = None,
    model_name: str = SERVING_MODEL,
) -> DataFrame:
    """Score every row of a Parquet feature table; ``keep`` lists the passthrough columns.

    Uses the ridge or boosted model at ``model_path`` if given, otherwise the serving model
    registered in ``data_dir``. Fails if the table is missing any of the model's features.
    """
    output_path = resolve_output_folder(spark, output_dir)
    if model_path:
        model = ServingModel.load(spark, model_path)
    elif not (
        model := data_dir
        and load_serving_model(spark, data_dir, output_path, model_name)
    ):
        raise LookupError(
            f"Give a model_path, or a data_dir in which {model_name} has a model"
        )
    return write_table_scores(model, spark.read.parquet(table_path), keep, output_path)


def forecast_explanations(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_name: str = SERVING_MODEL,
    horizon: int = HORIZONS[-1],
    top: int = 3,
) -> DataFrame:
    """Return the ``top`` features by absolute contribution to each state's forecast.

    Contributions are relative to a baseline of the model's fill values.
    """
    output_path = resolve_output_folder(spark, output_dir)
    model = load_serving_model(spark, data_dir, output_path, model_name)
    if model is None:
        return create_small_dataframe(spark, [], EXPLANATION_SCHEMA)
    if not model.is_linear:
        raise ValueError(
            f"Only a linear model can be explained, and run {model.run_id} is none"
        )
    linear_model = model.fitted
    horizon_index = model.horizons.index(horizon)
    terms = []
    for term_index, (name, value) in enumerate(
        zip(linear_model.features, model.history_inputs)
    ):
        weight = linear_model.weights[term_index][horizon_index]
        baseline = linear_model.fill_values[name]
        contribution = f"{number(weight)} * ({value} - {number(baseline)})"
        sort_fields = {"rank": f"-abs({contribution})", "term_no": str(term_index)}
        output_fields = {
            "feature": text(name),
            "feature_value": value,
            "contribution": contribution,
        }
        terms.append(struct(sort_fields | output_fields))
    daily_df = read_table(spark, data_dir, "capacity_daily")
    top_terms = model.last_rows(daily_df).selectExpr(
        "state",
        "date",
        f"posexplode(slice(sort_array({array(terms)}), 1, {top})) as (index, term)",
    )
    return top_terms.selectExpr(
        "state",
        "index + 1 as place",
        "date as forecast_date",
        "term.feature",
        "term.feature_value",
        "term.contribution",
    )


def request_scoring_audit(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_name: str = SERVING_MODEL,
) -> DataFrame:
    """Batch-score the queued requests and quarantine invalid ones.

    Audit logging is idempotent: each scored request gets one JSON line, even across reruns.
    """
    output_path = resolve_output_folder(spark, output_dir)
    model = load_serving_model(spark, data_dir, output_path, model_name)
    if model is None:
        return create_small_dataframe(spark, [], SCORED_REQUEST_SCHEMA)
    requests = repartition_small_scan(
        read_table(spark, data_dir, "predict_requests"), "request_id"
    )
    audit_log = Table(
        spark, f"{output_path}/audit_log", arrival_partition_expr(spark), "json"
    )
    quarantine = Table(
        spark, f"{output_path}/rejected_requests", arrival_partition_expr(spark)
    )
    has_flag = "array_contains(array_compact(horizon_flags), {})".format
    response_columns = aliased_columns(
        {
            f"y_pred_{horizon}": f"predictions[{index}]"
            for index, horizon in enumerate(model.horizons)
        },
        any_negative=has_flag(text(bounds.NEGATIVE_FLAG)),
        any_excessive=has_flag(text(bounds.EXCESSIVE_FLAG)),
    )
    with cached(model.score_requests(requests)) as scored_df:
        audit_records = model.audit_records(scored_df, milliseconds_each(scored_df))
        return run_concurrently(
            spark,
            lambda: materialize(
                scored_df.select("request_id", "status", "missing", *response_columns)
            ),
            lambda: audit_log.append_new(audit_records, ["request_id"]),
            lambda: quarantine.append_new(rejections(scored_df), ["request_id"]),
        )[0]


def _get_published_table(spark: SparkSession, output_path: str) -> Table:
    return Table(
        spark, f"{output_path}/published_forecasts", by_period(spark, "target_date")
    )


def _prepare_for_publishing(forecasts: DataFrame) -> DataFrame:
    return forecasts.where("y_pred is not null").selectExpr(
        "model_version",
        "state",
        "target_date",
        "forecast_date",
        "horizon",
        "written_at",
        f"{bounds.clamp_non_negative('y_pred')} as y_pred",
        "y_pred < 0 as clamped",
        "y_pred as raw_pred",
    )


def publish_forecasts(forecasts: DataFrame, output_path: str) -> Table:
    """Upsert raw forecasts into the published table and quarantine null predictions."""
    spark = forecasts.sparkSession
    table = _get_published_table(spark, output_path)
    quarantine = Table(spark, f"{output_path}/forecast_quarantine")
    null_forecasts = (
        forecasts.where("y_pred is null").select(*SCHEMAS["forecasts"]).distinct()
    )
    run_concurrently(
        spark,
        lambda: table.upsert(
            _prepare_for_publishing(forecasts), _PUBLISHED_KEY, _PUBLISHED_ORDER
        ),
        lambda: quarantine.append_new(
            null_forecasts, [*_PUBLISHED_KEY, "forecast_date", "written_at"]
        ),
    )
    return table


def republish_forecasts(
    forecasts: DataFrame, batch_timestamps: Collection[datetime], output_path: str
) -> Table:
    """Republish the raw forecasts written at ``batch_timestamps``, replacing earlier attempts.

    Dates that a batch no longer covers fall back to the latest of the remaining ``forecasts``.
    """
    batch_filter = f"written_at in ({', '.join(map(instant, batch_timestamps))})"
    table = _get_published_table(forecasts.sparkSession, output_path)
    table.retract(
        batch_filter,
        _PUBLISHED_KEY,
        _PUBLISHED_ORDER,
        _prepare_for_publishing(forecasts),
    )
    return table.upsert(
        _prepare_for_publishing(forecasts).where(batch_filter),
        _PUBLISHED_KEY,
        _PUBLISHED_ORDER,
    )


def forecast_table_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert and return the latest non-null forecast per model version, state and target date.

    Late-arriving batches never overwrite newer forecasts.
    """
    forecasts = read_table(spark, data_dir, "forecasts")
    return (
        publish_forecasts(forecasts, resolve_output_folder(spark, output_dir))
        .read()
        .drop("raw_pred")
    )
