with runs as (
    select *, status = 'completed' and asymmetric_rmse < naive and underprediction_rate <= 0.3
        as eligible
    from run_rows
), production as (
    select model_name, run_id as production_run_id from stage_holders where stage = 'Production'
)
select model_name, count(*) as n_runs, count(*) filter (eligible) as n_eligible,
    first(run_id order by asymmetric_rmse, run_id) filter (eligible) as best_run_id,
    min(asymmetric_rmse) filter (eligible) as best_asymmetric_rmse,
    production_run_id,
    n_eligible > 0 and best_run_id is distinct from production_run_id as promote
from runs left join production using (model_name)
group by model_name, production_run_id
