select stage_holders.model_name, stage, entry_id, run_id, artifact_path, registered_at,
    asymmetric_rmse,
    stage = 'Production' or stage = 'Staging'
        and not bool_or(stage = 'Production') over (partition by stage_holders.model_name)
        as serving
from stage_holders left join run_rows using (run_id)
