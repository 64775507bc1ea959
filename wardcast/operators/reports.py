"""Parse and flatten monitoring report files."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from wardcast.functions.sql import array, aliased_columns, struct, text
from wardcast.functions.times import parse_utc
from wardcast.operators.json_bodies import parse_bodies
from wardcast.operators.keyed import latest

REPORT_KIND = "monitoring_report"
HEALTH_CHECKS = ("schema", "completeness", "duplicates", "freshness")

# Detail fields vary by health check, so each check is parsed as a map of strings.
REPORT_SCHEMA = f"""struct<
    generated_at: string,
    alerts: array<struct<
        timestamp: string, severity: string, source: string, message: string, details: string>>,
    drift_report: struct<
        overall_drift: string,
        per_feature_drift: array<struct<
            feature: string, psi: double, ks_statistic: double, ks_p_value: double,
            drift_level: string, error: string>>>,
    health_report: struct<
        overall_health: string,
        n_rows: bigint,
        checks: struct<{", ".join(f"{check}: map<string, string>" for check in HEALTH_CHECKS)}>>>"""


def _build_check_expr(check: str) -> str:
    fields = f"parsed.health_report.checks.{check}"
    details = f"map_filter({fields}, (name, value) -> name not in ('check', 'passed'))"
    entry = {
        "check_name": text(check),
        "passed": f"try_cast({fields}['passed'] as boolean)",
        "details": f"to_json({details})",
    }
    return f"if({fields} is null, null, {struct(entry)})"


def filter_report_files(files: DataFrame) -> DataFrame:
    """Filter the ingested files to monitoring reports."""
    return files.where(f"startswith(file_name, {text(REPORT_KIND + '_')})")


def parse_reports(files: DataFrame) -> DataFrame:
    """Parse each report into one row of section columns, flagging malformed files as ``broken``."""
    id_cols = ["report_id", "model_name", "file_name"]
    return parse_bodies(
        filter_report_files(files), REPORT_SCHEMA, [*id_cols, "body"]
    ).select(
        *id_cols,
        *aliased_columns(
            broken="parsed is null",
            broken_body="if(parsed is null, body, null)",
            generated_at=parse_utc("parsed.generated_at"),
            overall_drift="coalesce(parsed.drift_report.overall_drift, 'unknown')",
            overall_health="coalesce(parsed.health_report.overall_health, 'unknown')",
            n_rows="parsed.health_report.n_rows",
            drift_entries="parsed.drift_report.per_feature_drift",
            checks=f"array_compact({array(map(_build_check_expr, HEALTH_CHECKS))})",
            alerts="parsed.alerts",
        ),
    )


def deduplicate_reports(files: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Select ``columns`` from the latest valid copy of each report file."""
    valid_df = parse_reports(files).where("not broken")
    projected = valid_df.select(
        "report_id", "model_name", "file_name", *aliased_columns(columns)
    )
    return latest(projected, ["model_name", "file_name"], ["report_id"])


def flatten_alerts(reports: DataFrame) -> DataFrame:
    entries = reports.selectExpr("*", "posexplode(alerts) as (index, alert)")
    return entries.selectExpr(
        "model_name",
        "file_name",
        "index + 1 as alert_no",
        f"{parse_utc('alert.timestamp')} as raised_at",
        "coalesce(alert.source, 'unknown') as source",
        "coalesce(alert.severity, 'info') as severity",
        "alert.message",
        "alert.details",
    )


def flatten_drift(reports: DataFrame) -> DataFrame:
    """Return one row per feature drift entry, excluding entries that report an error."""
    entries = reports.selectExpr("*", "posexplode(drift_entries) as (index, entry)")
    return entries.where("entry.error is null").selectExpr(
        "model_name",
        "index + 1 as entry_no",
        "file_name",
        "generated_at",
        "overall_drift",
        "overall_health",
        "entry.feature",
        "entry.psi",
        "entry.ks_statistic",
        "entry.ks_p_value",
        "entry.drift_level",
    )


def flatten_checks(reports: DataFrame) -> DataFrame:
    return reports.selectExpr(
        "model_name", "file_name", "overall_health", "inline(checks)"
    )
