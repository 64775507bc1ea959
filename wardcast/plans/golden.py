"""Golden sets: frozen test cases for detecting model regressions before release."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from wardcast.columns import HORIZONS, MEASURES, OCCUPANCY
from wardcast.functions.metrics import METRICS, error_metrics
from wardcast.functions.sql import derive, aliased_columns, number, struct
from wardcast.models.serving import ServingModel
from wardcast.operators import gates
from wardcast.operators.evaluation import PAIR_SCHEMA, build_horizon_pairs
from wardcast.operators.features import (
    ROW_KEY,
    NamedFeatures,
    PanelSpec,
    target_name,
    with_targets,
)
from wardcast.operators.splits import TEST_ROWS
from wardcast.session import materialize, resolve_output_folder, create_small_dataframe
from wardcast.settings import GoldenRules
from wardcast.sources.files import VersionedDocument, utc_now
from wardcast.sources.inputs import read_table, get_schema_ddl
from wardcast.sources.store import Table

GOLDEN_CHECKS = {
    "asymmetric_ok": "asymmetric_rmse",
    "rmse_ok": "rmse",
    "rate_ok": "underprediction_rate",
}

# Minimum rows of history saved before the golden rows, to support future models' lag features.
CONTEXT_ROWS = 60


def _load_stored_models(spark: SparkSession, data_dir: str) -> list[ServingModel]:
    return list(
        map(
            ServingModel.from_row,
            read_table(spark, data_dir, "stored_models").collect(),
        )
    )


def _get_required_features(models: Sequence[ServingModel]) -> tuple[NamedFeatures, int]:
    """Return the features the models require and their maximum lookback in rows."""
    feature_names = [name for model in models for name in model.fitted.features]
    features = NamedFeatures.among([OCCUPANCY, *feature_names])
    return features, max(
        (window_fn.before for window_fn in features.past.values()), default=0
    )


def _score_models(input_table: Table, models: Sequence[ServingModel]) -> DataFrame:
    """Return each model's unclamped predictions on the golden set, paired with their targets."""
    (features, lookback), metadata = _get_required_features(models), input_table.notes()
    if lookback > metadata["context_rows"]:
        raise ValueError(
            f"A model looks {lookback} rows back, further than the golden set was frozen"
        )
    n_tail_rows = metadata["test_rows"] + len(HORIZONS)
    history = features.compute(input_table.read(), n_tail_rows, PanelSpec(short=True))
    targets = {horizon: target_name(horizon) for horizon in HORIZONS}
    test_df = materialize(with_targets(history, OCCUPANCY, targets).rows)
    pairs = [
        derive(
            build_horizon_pairs(model.predict(test_df, model.history_inputs)),
            run_id=f"{model.run_id}L",
        )
        for model in models
    ]
    return reduce(DataFrame.union, pairs)


def golden_set_create(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    test_rows: int = TEST_ROWS,
) -> DataFrame:
    """Snapshot the held-out rows with the latest stored model's predictions and metrics."""
    models = {model.run_id: model for model in _load_stored_models(spark, data_dir)}
    runs = read_table(spark, data_dir, "training_runs")
    completed_runs = runs.where(runs.run_id.isin(list(models))).where(
        "status = 'completed'"
    )
    latest_run = completed_runs.orderBy(
        "finished_at", "run_id", ascending=False
    ).first()
    if latest_run is None:
        return create_small_dataframe(spark, [], PAIR_SCHEMA)

    output_root = resolve_output_folder(spark, output_dir)
    n_tail_rows = test_rows + len(HORIZONS)
    context_rows = max(_get_required_features(list(models.values()))[1], CONTEXT_ROWS)
    daily = read_table(spark, data_dir, "capacity_daily")
    imputed_df = (
        NamedFeatures.among(MEASURES)
        .compute(daily, last_rows=n_tail_rows + context_rows)
        .rows
    )
    input_table = Table(spark, f"{output_root}/golden_inputs").replace(
        imputed_df.where(f"position_total > {n_tail_rows}").select(*ROW_KEY, *MEASURES),
        {"test_rows": test_rows, "context_rows": context_rows},
    )
    pairs = _score_models(input_table, [models[latest_run.run_id]])
    golden_pairs = Table(spark, f"{output_root}/golden_pairs").replace(pairs).read()
    metrics = golden_pairs.agg(*aliased_columns(error_metrics())).first().asDict()
    VersionedDocument(spark, f"{output_root}/golden_baseline").write(
        {**metrics, "source_run_id": latest_run.run_id, "created_at": utc_now()}
    )
    return golden_pairs.drop("run_id")


def frozen_golden_gate(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: GoldenRules = GoldenRules(),
) -> DataFrame:
    """Check each stored model for regressions against the golden baseline in ``output_dir``.

    The golden set is created if missing. After that, new data and new runs do not change it.
    """
    output_root = resolve_output_folder(spark, output_dir)
    models = _load_stored_models(spark, data_dir)
    baseline_doc = VersionedDocument(spark, f"{output_root}/golden_baseline")
    if baseline_doc.latest()[1] is None:
        golden_set_create(spark, data_dir, output_root)
    baseline = baseline_doc.latest()[1] or {}
    if baseline and models:
        pairs = _score_models(Table(spark, f"{output_root}/golden_inputs"), models)
    else:
        pairs = create_small_dataframe(spark, [], get_schema_ddl("golden_pairs"))
    baseline_metrics = struct({name: number(baseline.get(name)) for name in METRICS})
    runs = read_table(spark, data_dir, "stored_models").select(
        "run_id", *aliased_columns(metrics=baseline_metrics)
    )
    return gates.judge_golden_sets(pairs, runs, rules).drop("mae")


def golden_regression_gate(
    spark: SparkSession, data_dir: str, rules: GoldenRules = GoldenRules()
) -> DataFrame:
    """Check each run's errors on its golden set against the metrics it recorded."""
    pairs = read_table(spark, data_dir, "golden_pairs")
    return gates.judge_golden_sets(
        pairs, read_table(spark, data_dir, "training_runs"), rules
    )


def check_release(
    spark: SparkSession,
    data_dir: str,
    run_id: int,
    rules: GoldenRules = GoldenRules(),
    output_dir: str | None = None,
) -> DataFrame:
    """Return one run's golden gate result, or raise ``ReleaseBlocked`` with the failed metrics.

    Uses the frozen golden set in ``output_dir`` if given, otherwise the run's own golden set from
    the input data. A run with no golden pairs fails the gate.
    """
    if output_dir:
        gate_results = frozen_golden_gate(spark, data_dir, output_dir, rules)
    else:
        gate_results = golden_regression_gate(spark, data_dir, rules)
    gate_results = gate_results.where(f"run_id = {run_id}")
    result = gate_results.first()
    if result is None:
        raise gates.ReleaseBlocked(run_id, ["no golden pairs"])
    if failed_metrics := [
        metric for check, metric in GOLDEN_CHECKS.items() if not result[check]
    ]:
        raise gates.ReleaseBlocked(run_id, failed_metrics)
    return gate_results
