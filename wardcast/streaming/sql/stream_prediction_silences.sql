with calls as (
    select model_uri, logged_at as silent_from, max(logged_at) over () as newest,
        lead(logged_at) over (partition by model_uri order by logged_at) as resumed_at
    from (select distinct model_uri, logged_at from prediction_audit)
)
select model_uri, silent_from, resumed_at,
    (epoch_us(coalesce(resumed_at, newest)) - epoch_us(silent_from)) / 60e6 as stale_minutes
from calls
where stale_minutes > 60
