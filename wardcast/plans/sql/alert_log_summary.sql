with alerts as (
    select model_name, file_name, unnest(json_extract(doc, '$.alerts[*]')) as alert from report_rows
)
select (alert ->> 'timestamp')::timestamp::date as alert_date,
    coalesce(alert ->> 'source', 'unknown') as source,
    coalesce(alert ->> 'severity', 'info') as severity,
    count(*) as n_alerts,
    count(distinct (model_name, file_name)) as n_reports,
    count(distinct model_name) as n_models,
    min((alert ->> 'timestamp')::timestamp) as first_at,
    max((alert ->> 'timestamp')::timestamp) as last_at
from alerts
group by all
