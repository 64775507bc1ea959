select model_name, entry_no, file_name, (doc ->> 'generated_at')::timestamp as generated_at,
    overall_drift, overall_health, entry ->> 'feature' as feature,
    (entry ->> 'psi')::double as psi, (entry ->> 'ks_statistic')::double as ks_statistic,
    (entry ->> 'ks_p_value')::double as ks_p_value, entry ->> 'drift_level' as drift_level
from report_drift_entries
where is_newest and (entry ->> 'error') is null
