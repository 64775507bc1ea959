with seen as (
    select column_name, count(*) as n, min(record_id) as first_record_id
    from (select record_id, unnest(json_keys(doc)) as column_name from json_records)
    group by column_name
), expected as (
    select feature as column_name from measure_names union all select unnest(['state', 'date'])
)
select column_name, coalesce(n, 0) as n_records,
    coalesce(n / (select count(*) from json_records), 0) as record_share, first_record_id,
    case when n is null then 'missing' when expected.column_name is null then 'extra'
        else 'present' end as status,
    bool_and(n is not null) over () as passed
from seen full join expected using (column_name)
