"""Helpers for building test input tables from records."""

import uuid
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wardcast.columns import DAY_KEY, MEASURES, OCCUPANCY
from wardcast.sources.inputs import SCHEMAS, get_schema_ddl

HEADER = [*DAY_KEY, *MEASURES]


def write_tables(data_dir: Path, **records: list[dict]) -> str:
    """Append a Parquet file to each given table and create any other missing tables as empty."""
    for table in SCHEMAS:
        path = Path(data_dir) / f"{table}.parquet"
        if table in records or not path.exists():
            path.mkdir(parents=True, exist_ok=True)
            schema = to_arrow_schema(StructType.fromDDL(get_schema_ddl(table)))
            arrow_table = pa.Table.from_pylist(records.get(table, []), schema)
            pq.write_table(arrow_table, path / f"{uuid.uuid4().hex}.parquet")
    return str(data_dir)


def july_timestamp(day: int, hour: float = 6) -> datetime:
    return datetime(2024, 7, 1, tzinfo=UTC) + timedelta(days=day - 1, hours=hour)


def daily_row(
    row_id: int, state: str | None, day: date | None, occupancy=10.0, **overrides
) -> dict:
    measures = dict.fromkeys(MEASURES, 1.0) | {OCCUPANCY: occupancy}
    return {"row_id": row_id, "state": state, "date": day, **measures, **overrides}


def pull(day: int, header: list[str] = HEADER) -> dict:
    """Build a pull record for the given day of July 2024, using the day as its ID."""
    return {
        "pull_id": day,
        "pulled_at": july_timestamp(day),
        "dataset_id": "beds",
        "header": header,
    }


def feed_row(
    row_id: int, pull_id: int, state, day, occupancy="10", **overrides
) -> dict:
    cells = dict.fromkeys(MEASURES, "1") | {
        "state": state,
        "date": day,
        OCCUPANCY: occupancy,
    }
    return {
        "row_id": row_id,
        "pull_id": pull_id,
        "received_at": july_timestamp(pull_id),
        **cells,
        **overrides,
    }


def run(run_id: int, error=1.0, rate=0.2, **overrides) -> dict:
    """Build a completed training run record that passes every promotion gate by default."""
    metrics = {
        "asymmetric_rmse": error,
        "rmse": 1.0,
        "mae": 1.0,
        "underprediction_rate": rate,
    }
    return {
        "run_id": run_id,
        "model_name": "occupancy_ridge",
        "model_type": "ridge",
        "status": "completed",
        "target_col": OCCUPANCY,
        "validation_status": "PASS",
        "naive_asymmetric_rmse": 5.0,
        "metrics": metrics,
        **overrides,
    }


def entry(
    entry_id: int, run_id: int, stage="Production", day=None, name="occupancy_ridge"
) -> dict:
    return {
        "entry_id": entry_id,
        "model_name": name,
        "stage": stage,
        "run_id": run_id,
        "artifact_path": f"models/{run_id}",
        "registered_at": july_timestamp(day or entry_id),
    }


def stored_model(run_id: int, weights: dict[str, float], training_max=100.0) -> dict:
    """Build a model record with weights scaled by horizon and all imputation medians set to 5."""
    terms = [
        {"feature": name, "median": 5.0, "weights": [weight * h for h in range(1, 8)]}
        for name, weight in weights.items()
    ]
    return {
        "run_id": run_id,
        "training_max": training_max,
        "intercepts": [0.0] * 7,
        "terms": terms,
    }
