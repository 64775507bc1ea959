with capacity as (
    select state, date as beds_date, arg_max(total_staffed_adult_icu_beds, row_id) as beds
    from history_rows where total_staffed_adult_icu_beds is not null group by all
)
select model_version, capacity.state, forecast_date, beds, beds_date, count(*)::int as n_days_over,
    min(target_date) as first_over_date, max(y_pred) as peak_forecast,
    max(y_pred - beds) as shortfall
from newest_forecasts
asof join capacity on newest_forecasts.state = capacity.state and forecast_date >= beds_date
where y_pred > beds
group by all
