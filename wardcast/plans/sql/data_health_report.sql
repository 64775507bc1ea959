with by_columns as (
    select pull_id, list(feature) || ['state', 'date'] as expected,
        coalesce(string_agg(feature, ',' order by feature) filter (not listed), '')
            as missing_columns,
        coalesce(avg(null_rate) filter (listed), 0) as overall_null_rate,
        count(*) filter (listed and null_rate > 0.5) = 0 as completeness_ok
    from pull_columns group by pull_id
)
select pull_id, n_rows, missing_columns,
    coalesce(array_to_string(list_sort(list_distinct(
        list_filter(header, lambda name: not list_contains(expected, name)))), ','), '')
        as extra_columns,
    missing_columns = '' and n_bad_dates = 0 as schema_ok,
    overall_null_rate, completeness_ok, duplicate_rows, days_behind,
    coalesce(days_behind <= 3, false) as freshness_ok,
    if(schema_ok and completeness_ok and freshness_ok and duplicate_rows = 0, 'healthy', 'degraded')
        as overall_health
from pull_counts join by_columns using (pull_id)
