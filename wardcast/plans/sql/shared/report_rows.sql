select model_name, file_name, doc,
    coalesce(doc ->> '$.drift_report.overall_drift', 'unknown') as overall_drift,
    coalesce(doc ->> '$.health_report.overall_health', 'unknown') as overall_health,
    file_name = max(file_name) over (partition by model_name) as is_newest
from (select *, if(json_valid(body), body, null)::json as doc from monitoring_reports)
where starts_with(file_name, 'monitoring_report_') and json_type(doc) = 'OBJECT'
qualify row_number() over (partition by model_name, file_name order by report_id desc) = 1
