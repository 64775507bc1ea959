with wanted as (select name from serving_terms union select 'month'),
last_rows as (select state, date from history_rows where place = n_places),
inputs as (select state, name, value from named_features where place = n_places),
scored as (
    select state, date, horizon, run_id, training_max,
        intercept + sum(weight * coalesce(value, fill)) as raw
    from last_rows join serving_terms on true left join inputs using (state, name)
    group by state, date, horizon, run_id, training_max, intercept
)
select state, date as forecast_date, date + horizon as target_date, horizon,
    greatest(raw, 0) as y_pred, run_id::varchar as model_version,
    case when raw < 0 then 'negative_prediction'
        when training_max > 0 and raw > 2 * training_max then 'exceeds_2x_training_max' end as flag
from scored
