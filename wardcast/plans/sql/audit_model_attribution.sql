with entries as (
    select *, 'models:/' || model_name || '/' || stage as uri,
        first(run_id) over (partition by uri order by registered_at desc, entry_id desc) as last_run
    from registry_log
)
select audit_id, logged_at, model_uri, entry_id, run_id, validation_status,
    run_id <> last_run as superseded
from prediction_audit
left join entries on uri = model_uri and registered_at <= logged_at
left join training_runs using (run_id)
qualify row_number() over (partition by audit_id order by registered_at desc, entry_id desc) = 1
