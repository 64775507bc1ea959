with cases as (
    select date_trunc('month', forecast_date)::date as month, model_version,
        y_pred - occupancy as e,
        count(*) over (partition by newest_forecasts.state, forecast_date, target_date)
            as n_versions
    from newest_forecasts
    join reported_occupancy
        on reported_occupancy.state = newest_forecasts.state and date = target_date
    where occupancy is not null
), errors as (
    select month, model_version, e from cases
    qualify n_versions = count(distinct model_version) over (partition by month)
)
select *,
    row_number() over (partition by month order by asymmetric_rmse, model_version)::int as place,
    place = 1 as best
from error_metrics
