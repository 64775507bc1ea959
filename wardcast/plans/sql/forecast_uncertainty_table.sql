with made as (
    select model_version, state, forecast_date, horizon, target_date, greatest(y_pred, 0) as y_pred
    from newest_forecasts
), residuals as (
    select model_version, horizon, target_date, occupancy - y_pred as residual
    from made
    join reported_occupancy on reported_occupancy.state = made.state and date = target_date
    where occupancy is not null
), offsets as (
    select model_version, horizon, forecast_date, count(*) as n_past,
        quantile_cont(residual, 0.025) as low, quantile_cont(residual, 0.975) as high
    from (select distinct model_version, horizon, forecast_date from made)
    join residuals using (model_version, horizon)
    where target_date <= forecast_date
    group by all
)
select made.*, coalesce(n_past, 0) as n_past,
    if(y_pred + low < 0, 0, y_pred + low) as y_low,
    if(y_pred + high < 0, 0, y_pred + high) as y_high
from made left join offsets using (model_version, horizon, forecast_date)
