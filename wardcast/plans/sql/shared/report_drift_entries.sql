select *, unnest(entries) as entry, generate_subscripts(entries, 1)::int as entry_no
from (
    select *, json_extract(doc, '$.drift_report.per_feature_drift[*]') as entries from report_rows
)
