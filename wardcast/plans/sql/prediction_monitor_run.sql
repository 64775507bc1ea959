with baseline as (
    select model_version as source, y_pred as value
    from forecast_rows where forecast_date < date '2024-06-01'
), observed as (
    select model_version as source, 0 as grp, written_at,
        if(forecast_date >= date '2024-06-01', y_pred, null) as value
    from forecast_rows
), figures as (
    select source, coalesce(max(n) / nullif(sum(n), 0), 1) as identical_fraction,
        sum(if(value < 0, n, 0))::bigint as n_negative,
        (epoch_us(timestamp '2024-07-15 07:00') - epoch_us(max(newest))) / 60e6 as stale_minutes
    from (select source, value, count(value) as n, max(written_at) as newest
        from observed group by all)
    group by source
)
select source as model_version, n_current, psi, psi_level as drift_level, identical_fraction,
    n_negative, stale_minutes,
    concat_ws(',', if(psi >= 0.2, 'prediction_drift', null),
        if(identical_fraction >= 0.5, 'dead_predictions', null),
        if(stale_minutes > 60, 'prediction_freshness', null),
        if(n_negative > 0, 'negative_predictions', null)) as failed_checks,
    if(failed_checks = '', 'healthy', 'degraded') as overall_status
from drift_index join figures using (source)
