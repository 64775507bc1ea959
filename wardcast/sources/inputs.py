"""Schemas and readers for the input tables, each stored as a ``NAME.parquet`` file or folder."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from wardcast.columns import MEASURES
from wardcast.functions.cells import nan_to_null
from wardcast.functions.metrics import METRICS
from wardcast.functions.sql import day, struct
from wardcast.sources.files import Folder

_METRICS_TYPE = f"struct<{', '.join(f'{name}: double' for name in METRICS)}>"

SCHEMAS = {
    "capacity_daily": {
        "row_id": "bigint",
        "state": "string",
        "date": "date",
        **dict.fromkeys(MEASURES, "double"),
    },
    "capacity_feed": {
        "row_id": "bigint",
        "pull_id": "bigint",
        "received_at": "timestamp",
        "state": "string",
        "date": "string",
        **dict.fromkeys(MEASURES, "string"),
    },
    "pulls": {
        "pull_id": "bigint",
        "pulled_at": "timestamp",
        "dataset_id": "string",
        "header": "array<string>",
    },
    "capacity_json": {"record_id": "bigint", "body": "string"},
    "forecasts": {
        "state": "string",
        "forecast_date": "date",
        "target_date": "date",
        "horizon": "int",
        "y_pred": "double",
        "model_version": "string",
        "written_at": "timestamp",
    },
    "training_runs": {
        "run_id": "bigint",
        "model_name": "string",
        "model_type": "string",
        "status": "string",
        "finished_at": "timestamp",
        "previous_run_id": "bigint",
        "target_col": "string",
        "validation_status": "string",
        "naive_asymmetric_rmse": "double",
        "metrics": _METRICS_TYPE,
        "features": "array<struct<name: string, importance: double>>",
    },
    "registry_log": {
        "entry_id": "bigint",
        "model_name": "string",
        "stage": "string",
        "run_id": "bigint",
        "artifact_path": "string",
        "registered_at": "timestamp",
    },
    "stored_models": {
        "run_id": "bigint",
        "training_max": "double",
        "intercepts": "array<double>",
        "terms": "array<struct<feature: string, median: double, weights: array<double>>>",
    },
    "golden_pairs": {"run_id": "bigint", "y_true": "double", "y_pred": "double"},
    "predict_requests": {
        "request_id": "bigint",
        "received_at": "timestamp",
        "body": "string",
    },
    "prediction_audit": {
        "audit_id": "bigint",
        "logged_at": "timestamp",
        "model_stage": "string",
        "model_uri": "string",
        "state": "string",
        "date": "date",
        "request_features": "array<struct<name: string, value: double>>",
        "predictions": "array<double>",
        "target_names": "array<string>",
        "flags": "array<string>",
        "latency_ms": "double",
    },
    "monitoring_reports": {
        "report_id": "bigint",
        "model_name": "string",
        "file_name": "string",
        "body": "string",
    },
}


def get_schema_ddl(table: str) -> str:
    return ", ".join(f"{name} {dtype}" for name, dtype in SCHEMAS[table].items())


def _replace_nan_with_null(df: DataFrame, dtypes: dict[str, str]) -> DataFrame:
    """Replace NaN with null on read, so downstream code only handles one kind of missing value."""

    def build_clean_expr(name: str, dtype: str) -> str:
        if dtype == _METRICS_TYPE:
            return struct(
                {metric: nan_to_null(f"{name}.{metric}") for metric in METRICS}
            )
        return nan_to_null(name) if dtype == "double" else name

    quoted_columns = {f"`{name}`": dtype for name, dtype in dtypes.items()}
    return df.selectExpr(
        *(
            f"{build_clean_expr(name, dtype)} as {name}"
            for name, dtype in quoted_columns.items()
        )
    )


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    df = spark.read.schema(get_schema_ddl(table)).parquet(f"{data_dir}/{table}.parquet")
    return _replace_nan_with_null(df, SCHEMAS[table])


def read_training_rows(spark: SparkSession, data_dir: str, end_date: date) -> DataFrame:
    """Read the snapshot rows dated before ``end_date``."""
    return read_table(spark, data_dir, "capacity_daily").where(
        f"date < {day(end_date)}"
    )


def read_raw_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table with the schema inferred from its files, for schema validation."""
    df = spark.read.parquet(f"{data_dir}/{table}.parquet")
    return _replace_nan_with_null(df, dict(df.dtypes))


def fingerprint_files(spark: SparkSession, path: str) -> int | None:
    """Hash file paths, sizes and modification times under ``path`` without reading the contents."""
    files = spark.read.load(path, "binaryFile", recursiveFileLookup=True)
    return files.selectExpr(
        "bit_xor(xxhash64(path, length, modificationTime))"
    ).first()[0]


def stream_table(
    spark: SparkSession, data_dir: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a table as a streaming file source."""
    reader = spark.readStream.schema(get_schema_ddl(table))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    name = f"{table}.parquet"
    if Folder(spark, data_dir).is_file(name):
        # The file source treats a plain path as a folder, so use a glob to match a single file.
        name = f"{{{name}}}"
    return _replace_nan_with_null(reader.parquet(f"{data_dir}/{name}"), SCHEMAS[table])
