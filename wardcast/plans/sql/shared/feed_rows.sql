with cells as (
    select row_id, pull_id, received_at, state, date as date_text,
        case when regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}(T00:00:00\.000)?')
            and date >= '0001' then try_cast(left(date, 10) as date) end as day,
        try_cast(regexp_extract(columns(* exclude (row_id, pull_id, received_at, state, date)),
            '^ *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *$') as double)
    from capacity_feed
)
select row_id, pull_id, received_at, state, date_text, day as date,
    day is null and coalesce(trim(date_text, ' '), '') <> '' as bad_date,
    day is not null and coalesce(trim(state, ' '), '') <> '' as has_key,
    nullif(nullif(columns(* exclude (row_id, pull_id, received_at, state, date_text, day)),
        'inf'::double), '-inf'::double)
from cells
