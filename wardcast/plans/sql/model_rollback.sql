with held as (
    select model_name, run_id as from_run_id from stage_holders where stage = 'Production'
)
select held.model_name, from_run_id, run_id as to_run_id, registered_at as to_registered_at,
    artifact_path, run_id is not null as rolled_back,
    coalesce(run_id, from_run_id) as serving_run_id
from held
left join registry_log
    on registry_log.model_name = held.model_name and stage = 'Production' and run_id <> from_run_id
qualify row_number() over (partition by held.model_name
    order by registered_at desc, entry_id desc) = 1
