from datetime import date

import pytest

from tests.tables import entry, run
from wardcast.plans import golden, governance
from wardcast.settings import PromotionRules
from wardcast.sources.files import VersionedDocument
from wardcast.sources.registry import Registry
from wardcast.sources.store import Table


@pytest.fixture
def runs_dir(tables) -> str:
    return tables(
        training_runs=[run(1), run(2, error=1.5, rate=0.4, previous_run_id=1)]
    )


@pytest.mark.parametrize(
    "rules, failed, n_entries",
    [
        (PromotionRules(), "reproducible,under_rate_ok", 8),
        (PromotionRules(gates=("under_rate_ok", "beats_naive")), "under_rate_ok", 4),
        (
            PromotionRules(reproducibility_tolerance=1.0, max_underprediction_rate=0.4),
            "",
            8,
        ),
        (PromotionRules(gates=()), "", 0),
    ],
)
def test_gates_can_be_disabled_or_relaxed(
    spark, runs_dir, out, rules, failed, n_entries
):
    first, second = sorted(
        governance.promotion_gate_run(spark, runs_dir, out, rules).collect()
    )
    assert (first.decision, second.failed_gates) == ("PROMOTED", failed)
    assert Table(spark, f"{out}/gate_report").read().count() == n_entries


def test_registry_upsert_ignores_duplicate_and_stale_entries(spark, tables, out):
    registry = Registry(spark, f"{out}/registry")
    assert registry.lookup("occupancy_ridge") is None
    data_dir = tables(registry_log=[entry(5, 50)])
    governance.registry_upsert(spark, data_dir, out)
    tables(registry_log=[entry(6, 60, day=1)])
    assert [
        row.run_id for row in governance.registry_upsert(spark, data_dir, out).collect()
    ] == [50]
    assert registry.history().count() == 2
    assert registry.lookup("occupancy_ridge", "Archived") is None
    assert registry.lookup("no'ne") is None


def test_rollback_request_is_idempotent(spark, tables, out):
    far_future = 100_000
    data_dir = tables(
        registry_log=[entry(1, 10), entry(2, 20), entry(3, 30, day=far_future)]
    )
    for _ in range(2):
        (row,) = governance.model_rollback(spark, data_dir, out, "incident-1").collect()
        assert (row.from_run_id, row.to_run_id, row.serving_run_id) == (30, 20, 20)
    assert Registry(spark, f"{out}/registry").history().count() == 4
    assert (
        governance.model_rollback(spark, data_dir, out, "incident-2")
        .first()
        .from_run_id
        == 20
    )


def test_golden_baseline_metrics_match_golden_set(spark, small_dir, out):
    pdf = golden.golden_set_create(spark, small_dir, out).toPandas()
    baseline = VersionedDocument(spark, f"{out}/golden_baseline").read()
    assert baseline["n_samples"] == len(pdf) > 0 and baseline["source_run_id"]
    assert baseline["mae"] == pytest.approx(
        (pdf["y_pred"] - pdf["y_true"]).abs().mean()
    )
