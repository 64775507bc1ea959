with wanted as (select distinct name from model_terms),
occupancy as (select * from filled_values where feature = 'staffed_adult_icu_bed_occupancy'),
inputs as (select row_id, name, value from named_features),
scored as (
    select run_id, state, place + horizon as place,
        intercept + sum(weight * coalesce(value, fill)) as y_pred
    from occupancy join model_terms on true left join inputs using (row_id, name)
    where n_places > 35 and n_places - occupancy.place between 7 and 34
    group by run_id, horizon, state, occupancy.place, intercept
), errors as (select run_id, y_pred - filled as e from scored join occupancy using (state, place)),
measured as (select * exclude (mae) from error_metrics),
baseline as (
    select * from measured join training_runs using (run_id)
    where status = 'completed' order by finished_at desc nulls last, run_id desc limit 1
)
select measured.*,
    baseline.asymmetric_rmse = 0 or measured.asymmetric_rmse <= 1.1 * baseline.asymmetric_rmse
        as asymmetric_ok,
    baseline.rmse = 0 or measured.rmse <= 1.1 * baseline.rmse as rmse_ok,
    measured.underprediction_rate <= baseline.underprediction_rate + 0.1 as rate_ok,
    asymmetric_ok and rmse_ok and rate_ok as passed
from measured join baseline on true
