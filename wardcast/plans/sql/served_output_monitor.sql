with logged as (
    select request_id, received_at::date as request_date, greatest(raw, 0) as value, flag,
        count(*) over (partition by received_at::date, greatest(raw, 0)) as n_same
    from request_scores
    where status = 'ok'
)
select request_date, count(distinct request_id) as n_calls,
    count(distinct request_id) filter (flag = 'negative_prediction') as n_negative,
    count(distinct request_id) filter (flag = 'exceeds_2x_training_max') as n_excessive,
    avg(value) as mean_prediction, max(value) as max_prediction,
    max(n_same) / count(*) as identical_fraction,
    if(n_negative = 0 and identical_fraction < 0.5, 'healthy', 'degraded') as overall_status
from logged
group by request_date
