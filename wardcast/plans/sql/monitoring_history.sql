with worst as (
    select model_name, file_name, (entry ->> 'psi')::double as max_psi,
        entry ->> 'feature' as worst_feature
    from report_drift_entries
    where max_psi is not null
    qualify row_number() over (partition by model_name, file_name
        order by max_psi desc, entry_no) = 1
)
select model_name, file_name, overall_drift, overall_health, max_psi, worst_feature,
    len(list_filter(['schema', 'completeness', 'duplicates', 'freshness'], lambda name:
        json_extract_string(doc, '/health_report/checks/' || name || '/passed') = 'false'))::int
        as n_failed_checks,
    lag(overall_drift) over by_name as previous_drift,
    max_psi - lag(max_psi) over by_name as psi_change
from report_rows left join worst using (model_name, file_name)
window by_name as (partition by model_name order by file_name)
