with cases as (
    select model_version, e, occupancy - y_true as naive
    from forecast_pairs
    join reported_occupancy
        on reported_occupancy.state = forecast_pairs.state and date = forecast_date
    where occupancy is not null
)
select model_version, count(*) as n_samples,
    sqrt(avg(if(e < 0, 3, 1) * e * e)) as model_asymmetric_rmse,
    sqrt(avg(if(naive < 0, 3, 1) * naive * naive)) as naive_asymmetric_rmse,
    if(naive_asymmetric_rmse = 0, 0,
        100 * (naive_asymmetric_rmse - model_asymmetric_rmse) / naive_asymmetric_rmse)
        as improvement_pct,
    avg((e < 0)::int) as underprediction_rate,
    0.3 - underprediction_rate as margin,
    model_asymmetric_rmse < naive_asymmetric_rmse as beats_naive,
    underprediction_rate <= 0.3 as under_rate_ok,
    if(beats_naive and under_rate_ok, 'PROMOTED', 'BLOCKED') as decision
from cases
group by model_version
