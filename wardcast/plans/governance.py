"""Model governance: promotion gates, the model registry and rollbacks."""

from pyspark.sql import DataFrame, SparkSession

from wardcast.functions.metrics import relative_change
from wardcast.functions.sql import aliased_columns, number, text
from wardcast.operators import gates
from wardcast.operators.chains import find_chain_roots
from wardcast.operators.keyed import latest, lookup
from wardcast.session import resolve_output_folder
from wardcast.settings import PromotionRules
from wardcast.sources.inputs import read_table
from wardcast.sources.registry import (
    ENTRY_ORDER,
    PRODUCTION,
    STAGING,
    Registry,
    get_production_entries,
)
from wardcast.sources.store import Table

_IS_COMPLETED = "status = 'completed'"


def promotion_gate_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: PromotionRules = PromotionRules(),
) -> DataFrame:
    """Evaluate promotion gates for completed runs and write a report row per run and gate."""
    runs = read_table(spark, data_dir, "training_runs")
    gate_results = gates.judge_runs(runs.where(_IS_COMPLETED), runs, rules)
    Table(spark, f"{resolve_output_folder(spark, output_dir)}/gate_report").replace(
        gate_results.selectExpr("run_id", "model_name", "inline(gates)", "decision")
    )
    return gate_results.selectExpr(
        "run_id",
        "model_name",
        "beats_naive",
        "improvement_pct",
        "validation_pass",
        "reproducible",
        "under_rate_ok",
        "array_join(failed, ',') as failed_gates",
        "decision",
    )


def promote_run(
    spark: SparkSession,
    data_dir: str,
    run_id: int,
    output_dir: str,
    artifact_path: str | None = None,
    rules: PromotionRules = PromotionRules(),
) -> DataFrame:
    """Promote a run to Production, or raise ``ReleaseBlocked`` with the failed gates.

    The run may come from the input data or from ``output_dir``. ``artifact_path`` defaults to the
    run's most recently registered artifact.
    """
    input_runs = read_table(spark, data_dir, "training_runs")
    runs = Table(spark, f"{output_dir}/training_runs").added_to(input_runs)
    candidate = runs.where(f"run_id = {run_id} and {_IS_COMPLETED}")
    gate_result = gates.judge_runs(candidate, runs, rules).first()
    if gate_result is None:
        raise LookupError(f"There is no completed run {run_id}")
    if gate_result.failed:
        raise gates.ReleaseBlocked(run_id, gate_result.failed)

    registry = Registry(spark, f"{output_dir}/registry")
    if artifact_path is None:
        registry_log = registry.added_to(read_table(spark, data_dir, "registry_log"))
        artifact_entries = registry_log.where(
            f"run_id = {run_id} and artifact_path is not null"
        )
        (artifact_path,) = artifact_entries.selectExpr(
            "max_by(artifact_path, registered_at)"
        ).first()
    registry.register_run(gate_result.asDict(), PRODUCTION, artifact_path)
    return registry.current().where(f"run_id = {run_id} and stage = {text(PRODUCTION)}")


def reproducibility_deviations(
    spark: SparkSession,
    data_dir: str,
    tolerance: float = PromotionRules.reproducibility_tolerance,
) -> DataFrame:
    """Return the relative difference per metric between each rerun and its previous run."""
    runs = read_table(spark, data_dir, "training_runs")
    reruns = gates.with_deviations(runs.where("previous_run_id is not null"), runs)
    return reruns.selectExpr(
        "run_id", "previous_run_id", "inline(deviations)"
    ).selectExpr(
        "run_id",
        "metric",
        "previous_run_id",
        "previous_value",
        "current_value",
        "relative_diff",
        f"relative_diff <= {number(tolerance)} as within_tolerance",
    )


def rerun_chain_drift(
    spark: SparkSession,
    data_dir: str,
    tolerance: float = PromotionRules.reproducibility_tolerance,
) -> DataFrame:
    """Compare each run with the root of its rerun chain to detect cumulative drift."""
    runs = read_table(spark, data_dir, "training_runs")
    errors = runs.selectExpr("run_id as node", "metrics.asymmetric_rmse as error")
    # Keep only edges to an earlier run that still exists, which also rules out cycles.
    candidate_edges = runs.selectExpr(
        "run_id as node", "least(previous_run_id, run_id) as claim"
    )
    resolved_edges = lookup(
        candidate_edges,
        runs.selectExpr("run_id as claim", "run_id as parent"),
        ["claim"],
        "left",
    )
    roots = find_chain_roots(
        resolved_edges.selectExpr("node", "nullif(parent, node) as parent")
    )
    root_errors = errors.selectExpr("node as root", "error as original")
    relative_diff = f"abs({relative_change('original', 'error')})"
    return lookup(roots.join(errors, "node"), root_errors, ["root"]).selectExpr(
        "node as run_id",
        "root as root_run_id",
        "depth",
        f"{relative_diff} as relative_diff",
        f"{relative_diff} <= {number(tolerance)} as within_tolerance",
    )


def best_run_selection(
    spark: SparkSession,
    data_dir: str,
    max_underprediction_rate: float = PromotionRules.max_underprediction_rate,
) -> DataFrame:
    """Select each model's best eligible run and compare it with the Production run.

    Eligible runs are completed, beat the naive baseline and meet the underprediction guardrail.
    """
    is_eligible = (
        f"{_IS_COMPLETED} and metrics.asymmetric_rmse < naive_asymmetric_rmse "
        f"and metrics.underprediction_rate <= {number(max_underprediction_rate)}"
    )
    aggregations = aliased_columns(
        n_runs="count(1)",
        n_eligible=f"count_if({is_eligible})",
        best=f"min(if({is_eligible}, struct(metrics.asymmetric_rmse as error, run_id), null))",
    )
    model_summary = (
        read_table(spark, data_dir, "training_runs")
        .groupBy("model_name")
        .agg(*aggregations)
    )
    production_entries = get_production_entries(
        read_table(spark, data_dir, "registry_log")
    )
    return model_summary.join(production_entries, "model_name", "left").selectExpr(
        "model_name",
        "n_runs",
        "n_eligible",
        "best.run_id as best_run_id",
        "best.error as best_asymmetric_rmse",
        "run_id as production_run_id",
        "best is not null and not (best.run_id <=> run_id) as promote",
    )


def registry_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the log into the registry and return each stage's current entry with a serving flag."""
    registry = Registry(spark, f"{resolve_output_folder(spark, output_dir)}/registry")
    current_entries = registry.apply(
        read_table(spark, data_dir, "registry_log")
    ).current()
    runs = read_table(spark, data_dir, "training_runs").select(
        "run_id", "metrics.asymmetric_rmse"
    )
    has_production = f"any(stage = {text(PRODUCTION)}) over (partition by model_name)"
    return lookup(current_entries, runs, ["run_id"], "left").selectExpr(
        "model_name",
        "stage",
        "entry_id",
        "run_id",
        "artifact_path",
        "registered_at",
        "asymmetric_rmse",
        f"stage = if({has_production}, {text(PRODUCTION)}, {text(STAGING)}) as serving",
    )


def _find_rollback_targets(history: DataFrame) -> DataFrame:
    """Return each model's current Production run and the most recent other run in that stage."""
    current_runs = get_production_entries(history).selectExpr(
        "model_name", "run_id as from_run_id"
    )
    production_history = lookup(
        history.where(f"stage = {text(PRODUCTION)}"), current_runs, ["model_name"]
    )
    previous_runs = latest(
        production_history.where("run_id <> from_run_id"), ["model_name"], ENTRY_ORDER
    )
    return current_runs.join(
        previous_runs.drop("from_run_id"), "model_name", "left"
    ).selectExpr(
        "model_name",
        "from_run_id",
        "run_id as to_run_id",
        "registered_at as to_registered_at",
        "artifact_path",
        "run_id is not null as rolled_back",
    )


def model_rollback(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    request: str = "rollback",
    model_name: str | None = None,
) -> DataFrame:
    """Roll back one or all models to the previous Production run by adding a registry entry.

    ``request`` is an idempotency key: its rollback targets are saved before they are applied, so a
    retry completes or confirms the same rollback instead of going back another version.
    """
    output_root = resolve_output_folder(spark, output_dir)
    registry = Registry(spark, f"{output_root}/registry").apply(
        read_table(spark, data_dir, "registry_log")
    )
    rollback_table = Table(spark, f"{output_root}/rollbacks/{request}")
    if not rollback_table.exists():
        model_filter = f"model_name = {text(model_name)}" if model_name else "true"
        rollback_table.replace(
            _find_rollback_targets(registry.history().where(model_filter)),
            {"for": model_name},
        )
    elif rollback_table.notes()["for"] != model_name:
        raise ValueError(
            f"The request '{request}' was made for other models; name a new one"
        )
    targets = rollback_table.read()
    runs_to_restore = targets.where("rolled_back").withColumnRenamed(
        "to_run_id", "run_id"
    )
    current_entries = registry.register(runs_to_restore, PRODUCTION, request).current()
    production_entries = current_entries.where(f"stage = {text(PRODUCTION)}")
    return targets.join(
        production_entries.selectExpr("model_name", "run_id as serving_run_id"),
        "model_name",
    )
