with deviating as (select distinct run_id from repeat_deviations where relative_diff > 0.01)
select run_id, model_name, coalesce(asymmetric_rmse < naive, false) as beats_naive,
    if(naive = 0, 0 * asymmetric_rmse, 100 * (naive - asymmetric_rmse) / naive) as improvement_pct,
    coalesce(validation_status = 'PASS', false) as validation_pass,
    deviating.run_id is null as reproducible,
    coalesce(underprediction_rate <= 0.3, false) as under_rate_ok,
    concat_ws(',', if(beats_naive, null, 'beats_naive'),
        if(validation_pass, null, 'validation_pass'),
        if(reproducible, null, 'reproducible'), if(under_rate_ok, null, 'under_rate_ok'))
        as failed_gates,
    if(failed_gates = '', 'PROMOTED', 'BLOCKED') as decision
from run_rows left join deviating using (run_id)
where status = 'completed'
