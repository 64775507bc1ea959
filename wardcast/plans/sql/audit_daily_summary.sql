with calls as (
    select *, list_filter(predictions, lambda p: not isnan(p)) as known,
        if(isnan(latency_ms), null, latency_ms) as latency
    from prediction_audit
)
select make_timestamp(epoch_us(logged_at))::date as log_date, model_uri,
    count(*) as n_calls,
    count(*) filter (list_contains(flags, 'negative_prediction')) as n_negative,
    count(*) filter (list_contains(flags, 'exceeds_2x_training_max')) as n_excessive,
    sum(len(known))::bigint as n_predictions,
    sum(list_sum(known)) / nullif(sum(len(known)), 0) as mean_prediction,
    quantile_cont(latency, 0.5) as latency_p50,
    quantile_cont(latency, 0.95) as latency_p95,
    max(latency) as latency_max,
    max(logged_at) as last_logged_at
from calls
group by all
