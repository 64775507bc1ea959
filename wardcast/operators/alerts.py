"""Alerts from health checks and drift results."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from wardcast.functions.sql import array, aliased_columns, struct, text


def _build_alert_expr(
    check_name: str, severity: str, observed: str, message: str, subject: str = "''"
) -> str:
    return struct(
        check_name=text(check_name),
        subject=subject,
        severity=severity,
        observed=f"double({observed})",
        message=message,
    )


def build_health_alerts(health_df: DataFrame) -> DataFrame:
    """Build one alert per failed ``check_health`` check, with completeness alerts per measure."""
    alerts_by_check = {
        "schema_ok": _build_alert_expr(
            "schema",
            "'critical'",
            "size(lacking)",
            "format_string('The header lacks [%s], and %d dates are malformed', "
            "array_join(lacking, ', '), n_bad_dates)",
        ),
        "duplicates_ok": _build_alert_expr(
            "duplicates",
            "'warning'",
            "duplicate_rows",
            "format_string('%d of %d rows share their key with another', duplicate_rows, n_rows)",
        ),
        "freshness_ok": _build_alert_expr(
            "freshness",
            "'warning'",
            "days_behind",
            "coalesce('The latest figures are ' || days_behind || ' days old', "
            "'The age of the figures cannot be told from their dates')",
        ),
    }
    completeness_alert = _build_alert_expr(
        "completeness",
        "'warning'",
        "c.null_rate",
        "format_string('%s has no number in %.1f%% of the rows; %.1f%% are allowed', "
        "c.name, 100 * c.null_rate, 100 * c.threshold)",
        subject="c.name",
    )
    check_alerts = array(
        f"if({passed_col}, null, {alert})"
        for passed_col, alert in alerts_by_check.items()
    )
    alerts = f"concat(array_compact({check_alerts}), transform(too_sparse, c -> {completeness_alert}))"
    return health_df.selectExpr("pull_id", f"inline({alerts})")


def build_drift_alerts(
    verdict_df: DataFrame, keep_cols: Sequence[str] = ()
) -> DataFrame:
    """Build a ``drift_verdict`` summary alert and a warning per feature with significant drift."""
    summary_alert = _build_alert_expr(
        "drift_summary",
        "severity",
        "significant",
        "format_string('Of %d features, %d drifted significantly and %d moderately', "
        "total, significant, moderate)",
    )
    feature_alert = _build_alert_expr(
        "feature_drift",
        "'warning'",
        "f.psi",
        "format_string('%s has moved: stability index %.4f, KS p-value %.4f', "
        "f.feature, f.psi, f.ks_p_value)",
        subject="f.feature",
    )
    warnings = f"transform(filter(features, f -> f.drift_level = 'significant'), f -> {feature_alert})"
    alerts_df = verdict_df.select(
        *keep_cols,
        *aliased_columns(alerts=f"concat(array({summary_alert}), {warnings})"),
    )
    return alerts_df.selectExpr(*keep_cols, "inline(alerts)")
