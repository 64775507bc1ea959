with offsets as (
    select model_version, horizon, count(*) as n_calibration,
        quantile_cont(-e, 0.025) as low_offset, quantile_cont(-e, 0.975) as high_offset
    from forecast_pairs where target_date < date '2024-06-01' group by all
), later as (select * from forecast_pairs where target_date >= date '2024-06-01')
select model_version, horizon, n_calibration, low_offset, high_offset, count(e) as n_checked,
    count(*) filter (-e < low_offset - 1e-6) as n_below,
    count(*) filter (-e > high_offset + 1e-6) as n_above,
    1 - (n_below + n_above) / nullif(n_checked, 0) as coverage
from offsets left join later using (model_version, horizon)
group by model_version, horizon, n_calibration, low_offset, high_offset
