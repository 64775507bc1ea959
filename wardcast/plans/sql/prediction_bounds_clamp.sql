with bound as (
    select max(staffed_adult_icu_bed_occupancy) as training_max
    from daily_rows where date < date '2024-03-15'
)
select model_version, forecast_date, training_max, count(y_pred) as n_predictions,
    count(*) filter (y_pred < 0) as n_negative,
    count(*) filter (training_max > 0 and y_pred > 2 * training_max) as n_excessive,
    min(y_pred) as min_raw, max(y_pred) as max_raw, avg(if(y_pred < 0, 0, y_pred)) as mean_clamped,
    concat_ws(',', if(n_negative > 0, 'negative_prediction', null),
        if(n_excessive > 0, 'exceeds_2x_training_max', null)) as flags
from forecast_rows, bound
group by model_version, forecast_date, training_max
