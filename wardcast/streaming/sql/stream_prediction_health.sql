with counts as (
    select model_version, date_trunc('hour', make_timestamp(epoch_us(written_at))) as window_start,
        y_pred, count(y_pred) as n, count(*) - count(y_pred) as n_null, max(written_at) as newest
    from forecast_rows group by all
)
select model_version, window_start, sum(n)::bigint as n_predictions,
    sum(n_null)::bigint as n_missing, sum(if(y_pred < 0, n, 0))::bigint as n_negative,
    min(y_pred) as min_prediction, coalesce(max(n) / nullif(sum(n), 0), 1) as identical_fraction,
    max(newest) as last_written_at, n_negative = 0 and identical_fraction < 0.5 as healthy
from counts
group by model_version, window_start
