import json
from datetime import date

import numpy as np
import pandas as pd
import pytest
from tests.tables import july_timestamp
from wardcast.plans import predictions
from wardcast.settings import PredictionRules
from wardcast.sources.store import Table

BASELINE_VALUES = np.linspace(0, 10, 200)


def test_prediction_thresholds_and_as_of_are_configurable(spark, small_dir, out):
    rules = PredictionRules(psi_threshold=0, dead_fraction=2, max_stale_minutes=60)
    result_df = predictions.prediction_monitor_run(
        spark, small_dir, out, as_of=july_timestamp(30), rules=rules
    )
    assert all(
        row.failed_checks.startswith("prediction_drift,prediction_f")
        for row in result_df.collect()
    )
    report = Table(spark, f"{out}/prediction_reports").read().first()
    assert [check.threshold for check in report.checks] == [0, 2, 60, 0]


def report_row(report_id: int, second: int, psi: float, **extra_fields) -> dict:
    body = {
        "drift_report": {"per_feature_drift": [{"feature": "a", "psi": psi}]},
        **extra_fields,
    }
    file_name = f"monitoring_report_20240601T00000{second}.json"
    return {
        "report_id": report_id,
        "model_name": "m",
        "file_name": file_name,
        "body": json.dumps(body),
    }
