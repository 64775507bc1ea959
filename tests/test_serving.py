import json
import math
from datetime import date
from pathlib import Path

import pytest

from tests.comparison import assert_same_rows
from tests.tables import daily_row, entry, july_timestamp, stored_model
from wardcast.columns import OCCUPANCY
from wardcast.plans import audit, predictions, serving
from wardcast.session import create_small_dataframe
from wardcast.sources.files import VersionedDocument
from wardcast.sources.inputs import read_table
from wardcast.sources.store import Table

MODELS = [
    stored_model(1, {OCCUPANCY: 1.0}, training_max=30.0),
    stored_model(2, {OCCUPANCY: 2.0}),
]


@pytest.mark.parametrize(
    "log, run_id",
    [
        ([entry(1, 1), entry(2, 2, "Staging")], 1),
        (
            [entry(1, 1, "Staging"), entry(2, 2, "Staging"), entry(3, 1, "production")],
            2,
        ),
        ([entry(1, 1, "Staging"), entry(2, 404)], None),
    ],
)
def test_production_model_takes_precedence_over_staging(
    spark, tables, out, log, run_id
):
    model = serving.load_serving_model(
        spark, tables(registry_log=log, stored_models=MODELS), out
    )
    assert (model and model.run_id) == run_id


def test_rerun_overwrites_only_its_batch_date(spark, tables, out):
    daily_rows = [
        daily_row(1, "A", date(2024, 7, 1)),
        daily_row(2, "B", date(2024, 6, 1), -1.0),
    ]
    data_dir = tables(
        capacity_daily=daily_rows, registry_log=[entry(1, 1)], stored_models=MODELS
    )
    for _ in range(2):
        serving.daily_forecast_batch(spark, data_dir, out)
    summary = VersionedDocument(spark, f"{out}/forecast_runs").read()
    assert (summary["n_predictions"], summary["n_clamped"]) == (14, 7)
    assert summary["flags"] == ["exceeds_2x_training_max", "negative_prediction"]

    tables(capacity_daily=[daily_row(3, "A", date(2024, 7, 2))])
    serving.daily_forecast_batch(spark, data_dir, out)
    batch_counts_df = (
        Table(spark, f"{out}/forecast_batches").read().groupBy("batch_date").count()
    )
    assert dict(batch_counts_df.collect()) == {
        date(2024, 7, 1): 14,
        date(2024, 7, 2): 14,
    }


def request_row(request_id: int, occupancy) -> dict:
    body = json.dumps({"features": {OCCUPANCY: occupancy}})
    return {"request_id": request_id, "received_at": july_timestamp(1), "body": body}


def test_audit_log_is_append_only(spark, tables, out):
    def read_audit_files() -> dict[Path, str]:
        return {
            path: path.read_text()
            for path in Path(out, "audit_log/data").rglob("*.json")
        }

    requests = [request_row(1, 10), request_row(1, 10), request_row(2, "many")]
    data_dir = tables(
        predict_requests=requests, registry_log=[entry(1, 1)], stored_models=MODELS
    )
    serving.request_scoring_audit(spark, data_dir, out)
    files_before = read_audit_files()
    tables(predict_requests=[request_row(3, None)])
    serving.request_scoring_audit(spark, data_dir, out)

    assert files_before.items() <= read_audit_files().items()
    records = [
        json.loads(line)
        for text in read_audit_files().values()
        for line in text.splitlines()
    ]
    first, third = sorted(records, key=lambda record: record["request_id"])
    assert first["model_uri"] == "models:/occupancy_ridge/Production"
    assert 0 < first["latency_ms"] < 600_000 < first["queued_ms"]
    assert (first["predictions"][6], first["flags"]) == (
        70,
        ["exceeds_2x_training_max"],
    )
    assert (third["request_features"], third["predictions"][0]) == (
        [{"name": OCCUPANCY}],
        5,
    )
    rejected_df = (
        Table(spark, f"{out}/rejected_requests").read().select("request_id", "reason")
    )
    assert rejected_df.collect() == [(2, "bad_value")]


def test_audit_jobs_read_generated_audit_log(spark, tables, out):
    requests = [request_row(1, 10), request_row(2, -1)]
    data_dir = tables(
        predict_requests=requests, registry_log=[entry(1, 1)], stored_models=MODELS
    )
    for _ in range(2):
        (daily_report,) = audit.served_output_monitor(spark, data_dir, out).collect()
    assert (
        daily_report.n_calls,
        daily_report.n_negative,
        daily_report.overall_status,
    ) == (2, 1, "degraded")
    (summary,) = audit.audit_daily_summary(
        spark, data_dir, f"{out}/audit_log"
    ).collect()
    assert (summary.n_calls, summary.mean_prediction) == (
        2,
        daily_report.mean_prediction,
    )
    attribution_df = audit.audit_model_attribution(spark, data_dir, f"{out}/audit_log")
    assert dict(attribution_df.select("audit_id", "run_id").collect()) == {1: 1, 2: 1}


def test_score_feature_table_aligns_imputes_and_clamps(spark, tables, tmp_path, out):
    data_dir = tables(registry_log=[entry(1, 1)], stored_models=MODELS)
    path = f"{tmp_path}/table"
    rows = [
        {"id": n, OCCUPANCY: value} for n, value in enumerate([10, None, math.nan, -1])
    ]
    create_small_dataframe(
        spark, rows, f"extra string, {OCCUPANCY} float, id int"
    ).write.parquet(path)
    scores_df = serving.score_feature_table(
        spark, path, ["id"], data_dir=data_dir, output_dir=out
    )
    assert_same_rows(
        scores_df.where("horizon = 7").select("id", "y_pred", "flag").collect(),
        [
            (0, 70.0, "exceeds_2x_training_max"),
            (1, 35.0, None),
            (2, 35.0, None),
            (3, 0.0, "negative_prediction"),
        ],
    )
    summary = VersionedDocument(spark, f"{out}/scoring_runs").read()
    assert (summary["n_predictions"], summary["n_clamped"]) == (28, 7)
    with pytest.raises(ValueError, match=OCCUPANCY):
        serving.score_feature_table(
            spark, f"{data_dir}/pulls.parquet", data_dir=data_dir
        )


def test_forecast_upsert_is_idempotent(spark, awkward_dir, out):
    published = serving.forecast_table_upsert(spark, awkward_dir, out).collect()
    quarantined = Table(spark, f"{out}/forecast_quarantine").read().collect()
    assert_same_rows(
        serving.forecast_table_upsert(spark, awkward_dir, out).collect(), published
    )
    assert_same_rows(
        Table(spark, f"{out}/forecast_quarantine").read().collect(), quarantined
    )
    assert quarantined and all(row.y_pred is None for row in quarantined)


def test_clamping_preserves_row_count_and_nulls(spark, awkward_dir, out):
    predictions.prediction_bounds_clamp(spark, awkward_dir, out)
    raw = [row.y_pred for row in read_table(spark, awkward_dir, "forecasts").collect()]
    clamped = Table(spark, f"{out}/clamped_forecasts").read().collect()
    assert len(clamped) == len(raw) and [row.y_pred for row in clamped].count(
        None
    ) == raw.count(None)
    flagged_negative = [
        row.y_pred for row in clamped if row.flag == "negative_prediction"
    ]
    assert flagged_negative == [0 for value in raw if value is not None and value < 0]
